from collections import Counter
from itertools import islice, product

import pytest

from parcelweave.operators import active_learning
from parcelweave.operators.blocking import attach_records
from parcelweave.operators.model import DEFAULT_MODEL
from parcelweave.operators.sampling import sample_pairs
from parcelweave.plans import labelling
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import create_local_df
from tests import brute_force
from tests.made_up import pair_label
from tests.support import (
    add_file,
    assert_same_rows,
    connect,
    run_reference_query,
    read_rows,
    replace_tables,
    count_shuffled_rows,
    write_tables,
)


def test_incremental_label_merge_matches_full_merge(
    spark, data_dir, duck, tmp_path, output_dir
):
    labels = read_rows(data_dir, "pair_labels")
    for batch in (2, 0, 1, 0):
        input_dir = write_tables(tmp_path / str(batch), pair_labels=labels[batch::3])
        merged_df = labelling.merge_labels(spark, input_dir, output_dir)
    assert_same_rows(merged_df, run_reference_query(duck, "merge_labels"))
    assert all(path.endswith(".json") for path in merged_df.inputFiles())


def test_training_sample_is_half_likely_pairs_and_half_uniform(
    spark, data_dir, duck, tmp_path
):
    records = {
        (row["dataset"], row["gid"]): row
        for row in run_reference_query(duck, "compared_records")
    }
    sample = labelling.sample_training_pairs(spark, data_dir).collect()
    assert len({row[:2] for row in sample}) == len(sample)
    assert Counter(row.likely for row in sample) == {True: 37_500, False: 37_500}
    for messy_id, canonical_id, likely in sample:
        a = records["messy", messy_id]
        b = records["canonical", canonical_id]
        same_street = a["street"] is not None and a["street"] == b["street"]
        assert likely == bool(
            same_street or brute_force.block_keys(a) & brute_force.block_keys(b)
        )
    for column_index, side in enumerate(("messy", "canonical")):
        gids = sorted(gid for dataset, gid in records if dataset == side)
        quartile_by_gid = {gid: 4 * rank // len(gids) for rank, gid in enumerate(gids)}
        counts = Counter(
            quartile_by_gid[row[column_index]] for row in sample if not row.likely
        )
        assert all(0.2 < counts[quartile] / 37_500 < 0.3 for quartile in range(4))

    reordered_dir = replace_tables(
        tmp_path, data_dir, addresses=read_rows(data_dir, "addresses")[::-1]
    )
    assert sorted(
        labelling.sample_training_pairs(spark, reordered_dir).collect()
    ) == sorted(sample)


@pytest.mark.parametrize(
    "street, size, likely, unlikely",
    [
        ("id", 500, 30, 470),
        ("id", 5000, 30, 870),
        ("id = 0", 500, 442, 58),
        ("'ONE'", 501, 501, 0),
        ("NULL", 500, 0, 500),
    ],
)
def test_sampling_fills_shortfall_from_other_stratum(
    spark, street, size, likely, unlikely
):
    records_df = spark.range(30).selectExpr("id AS gid", f"string({street}) AS street")
    sample = (
        sample_pairs(records_df, records_df, [("street",)], size).distinct().collect()
    )
    assert Counter(row.likely for row in sample) == Counter(
        {True: likely, False: unlikely}
    )


def test_large_review_queue_includes_all_unlabelled_candidates(spark, tiny_dir):
    queue_df = labelling.review_queue(spark, tiny_dir, size=10**6)
    connection = connect(tiny_dir)
    labelled_pairs = {
        (row["messy_id"], row["canonical_id"])
        for row in read_rows(tiny_dir, "pair_labels")
    }
    candidate_pairs = {
        (row["messy_id"], row["canonical_id"])
        for row in run_reference_query(connection, "candidate_pairs")
    }
    assert sorted(row[:2] for row in queue_df.collect()) == sorted(
        candidate_pairs - labelled_pairs
    )


def test_active_labelling_resumes_after_last_labelled_round(
    spark, data_dir, tmp_path, output_dir
):
    labels = read_rows(data_dir, "pair_labels")
    round1, round2, round3 = (
        [row for row in labels if row["label_round"] == n] for n in (1, 2, 3)
    )
    round1 = [row for row in round1 if row["label"] == "match"]
    input_dir = replace_tables(tmp_path, data_dir, pair_labels=round1 + round2)
    progress = sorted(
        labelling.active_labelling(spark, input_dir, output_dir, size=50).collect()
    )
    assert [(row.queued, row.verdicts, row.retrained) for row in progress] == [
        (50, len(round1), False),
        (50, len(round2), True),
    ]

    store = TableStore(spark, output_dir)
    queued = store.read("review_queue").collect()
    assert all(abs(row.confidence - 0.5) < 0.1 for row in queued)
    unsure_labels = [pair_label(*row[:2], "unsure", 3) for row in queued]
    add_file(input_dir, "pair_labels", round3 + unsure_labels)
    (resumed,) = labelling.active_labelling(
        spark, input_dir, output_dir, size=50
    ).collect()
    assert resumed.verdicts == len(round3) + 50
    assert resumed.judged_pairs > progress[-1].judged_pairs
    assert resumed.accuracy_before > 0.9
    assert not {row[:2] for row in queued} & {
        row[:2] for row in store.read("review_queue").collect()
    }


def test_active_labelling_handles_failed_retraining_and_late_arriving_labels(
    spark, tiny_dir, tmp_path, output_dir, monkeypatch
):
    labels = [row | {"label_round": 5} for row in read_rows(tiny_dir, "pair_labels")]
    input_dir = replace_tables(tmp_path, tiny_dir, pair_labels=labels[30:])
    store = TableStore(spark, output_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(active_learning, "fit_classifier", lambda *_: 1 / 0)
        labelling.active_labelling(spark, input_dir, output_dir)
    unlabelled_db = connect(input_dir, pair_labels="SELECT * FROM pair_labels LIMIT 0")
    assert_same_rows(
        store.read("review_queue"), run_reference_query(unlabelled_db, "review_queue")
    )
    assert labelling.active_labelling(spark, input_dir, output_dir).isEmpty()
    assert store.version("classifier") == 1

    add_file(
        input_dir, "pair_labels", [row | {"label_round": 1} for row in labels[:30]]
    )
    assert labelling.active_labelling(spark, input_dir, output_dir).first().retrained
    assert_same_rows(
        store.read("labels"), run_reference_query(connect(input_dir), "merge_labels")
    )


def test_duplicate_group_expansion_is_limited_by_queue_size(spark):
    def make_duplicates(house: str):
        columns = (
            f"'{house}' house",
            "'STATE' street",
            "-87D lng",
            "41D lat",
            "'' address",
        )
        return spark.range(2000).selectExpr("id AS gid", *columns)

    labelled_pairs = {(0, 0), (0, 3), (1, 0), *((0, n) for n in range(20, 2000))}
    labelled_df = create_local_df(
        spark, labelled_pairs, "messy_id bigint, canonical_id bigint"
    )
    candidates = active_learning.Candidates(
        make_duplicates("7"), make_duplicates("8"), DEFAULT_MODEL.columns
    )
    queue_df = candidates.least_sure(DEFAULT_MODEL, labelled_df, 50)
    unlabelled_pairs = (
        pair for pair in product(range(2000), repeat=2) if pair not in labelled_pairs
    )
    assert sorted(row[:2] for row in queue_df.collect()) == list(
        islice(unlabelled_pairs, 50)
    )

    group_pairs_df = spark.sql("SELECT 0L messy_id, 0L canonical_id, 0.5D confidence")
    assert candidates.unfolder(labelled_df.limit(0), 50)(group_pairs_df).count() == 50


def test_only_pairs_eligible_for_review_queue_are_shortlisted(spark, no_broadcast):
    columns = (
        "id AS messy_id",
        "id AS canonical_id",
        "0.5D + (id DIV 2) / 1e4 AS confidence",
    )
    scored_df = spark.range(9000).selectExpr(*columns)
    labelled_df = scored_df.where("messy_id % 3 = 0").drop("confidence")
    shortlist_df = active_learning._shortlist_group_pairs(scored_df, labelled_df, 20)
    assert sorted(row.messy_id for row in shortlist_df.collect()) == list(range(30))


def test_attach_records_does_not_shuffle_unlabelled_records(spark, no_broadcast):
    records_df = spark.range(20_000).selectExpr("id AS gid", "-id AS house")
    pairs_df = spark.range(100).selectExpr(
        "id * 7 AS messy_id", "id * 250 AS canonical_id"
    )
    joined_df = attach_records(pairs_df, records_df, records_df).select(
        "messy_house", "canonical_house"
    )
    assert sorted(joined_df.collect(), reverse=True) == [
        (-7 * n, -250 * n) for n in range(80)
    ]
    assert 0 < count_shuffled_rows(joined_df) < 1000
