"""Tests for whole-address blocking and comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest

from parcelweave.operators.blocking import count_candidates, pair_candidates
from parcelweave.operators.features import COMPARATORS
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.operators.standardize import COMPONENTS
from parcelweave.plans.learning import widen_blocking
from parcelweave.plans.scoring import compare_whole_addresses
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import create_local_df
from tests import brute_force
from tests.made_up import CITY_TERMS, address, building
from tests.support import assert_same_rows, run_reference_query, write_tables


@pytest.fixture(scope="module")
def records(duck) -> dict[tuple, dict]:
    return {
        (row["dataset"], row["gid"]): row
        for row in run_reference_query(duck, "compared_records")
    }


def ids_of(pair: dict) -> tuple[tuple, tuple]:
    return ("messy", pair["messy_id"]), ("canonical", pair["canonical_id"])


def test_whole_address_comparison_uses_components_with_text_fallback(
    spark, data_dir, duck, records
):
    def compare_records(a: dict, b: dict) -> tuple:
        if not (a["address"] and b["address"]):
            return "missing", None, None, None
        if a["street"] and b["street"]:
            shared_components = [name for name in COMPONENTS if a[name] and b[name]]
            basis, text_pairs = "components", [
                (a[name], b[name]) for name in shared_components
            ]
            one_sided = [name for name in COMPONENTS if bool(a[name]) != bool(b[name])]
            component_diffs = [
                name for name in shared_components if a[name] != b[name]
            ], one_sided
        else:
            basis, component_diffs = "text", (None, None)
            text_pairs = [(a["address"].upper(), b["address"].upper())]
        cost = sum(brute_force.gap_cost(*pair) for pair in text_pairs)
        return (
            basis,
            cost / sum(len(left + right) for left, right in text_pairs),
            *component_diffs,
        )

    columns = "messy_id", "canonical_id", "basis", "distance", "differing", "one_sided"
    expected = [
        dict(zip(columns, (a[1], b[1], *compare_records(records[a], records[b]))))
        for a, b in map(ids_of, run_reference_query(duck, "candidate_pairs"))
    ]
    assert {row["basis"] for row in expected} == {"missing", "components", "text"}
    assert_same_rows(compare_whole_addresses(spark, data_dir), expected)


def test_whole_address_plan_has_two_arrow_udfs_and_no_higher_order_functions(
    spark, tiny_dir
):
    plan = compare_whole_addresses(spark, tiny_dir)._jdf.queryExecution().sparkPlan()
    assert "lambdafunction" not in plan.toString()
    while plan.nodeName() != "ArrowEvalPython":
        plan = plan.child()
    assert plan.udfs().size() == 2


@pytest.mark.parametrize(
    "messy, canonical, distance",
    [
        ({}, {}, 0),
        ({"address": None, "street": None}, {}, 0),
        ({"unit": "#2"}, {"zip": "60601"}, 0),
        ({"house": "8", "street": "ÉLM"}, {}, 4 / 8),
        ({"house": "7E", "street": "LM"}, {}, 4 / 8),
        ({"direction": ""}, {"direction": "N\tW"}, 4 / 11),
        ({"address": "7", "street": None}, {}, 5 / 6),
        ({"address": "7 ELM", "house": "9", "street": None}, {}, 0),
    ],
)
def test_whole_address_distance_handles_equal_null_and_empty_values(
    spark, messy, canonical, distance
):
    comparator = COMPARATORS["whole_address"]
    defaults = dict(address="7 elm", house="7", street="ELM")
    pair = {
        f"{side}_{name} string": (defaults | overrides).get(name)
        for side, overrides in (("messy", messy), ("canonical", canonical))
        for name in comparator.columns
    }
    pairs_df = create_local_df(spark, [pair.values()], ", ".join(pair))
    assert pairs_df.select(comparator.measure()).collect() == [(distance,)]


def test_comparison_preserves_duplicate_and_null_ids(spark, tmp_path):
    buildings = [building(1, "7", "ELM"), building(1, "7", "ELM"), building(None)]
    tables = dict(addresses=[address(5, "8", "ELM")], address_terms=CITY_TERMS)
    result_df = compare_whole_addresses(
        spark, write_tables(tmp_path, buildings=buildings, **tables)
    )
    assert result_df.orderBy("messy_id").collect() == [
        (None, 5, "missing", None, None, None),
        *[(1, 5, "components", 2 / 8, ["house"], ["city", "state"])] * 2,
    ]


def test_widen_blocking_selects_rules_for_uncovered_matches(
    spark, data_dir, duck, records, output_dir
):
    predicate_values = {record_id: {} for record_id in records}
    for row in run_reference_query(duck, "rule_keys"):
        if row["key"] and "+" not in row["rule_name"]:
            predicate_values[row["dataset"], row["gid"]][row["rule_name"]] = [
                row["key"]
            ]
    for record_id, row in records.items():
        normalized = (row["address"] or "").upper().replace(".", "").replace(",", "")
        if words := [word.decode() for word in normalized.encode().split()]:
            text = " ".join(words)
            predicate_values[record_id] |= dict(text=[text], prefix7=[text[:7]])
            predicate_values[record_id] |= dict(first_word=words[:1], word=words)
    predicates = sorted(set().union(*predicate_values.values()))

    def get_blocking_keys(record_id: tuple, rule: str) -> set:
        return set(
            product(
                *(predicate_values[record_id].get(name, ()) for name in rule.split("+"))
            )
        )

    uncovered = {
        ids_of(row)
        for row in run_reference_query(duck, "judged_scores")
        if row["label"] == "match"
    }
    uncovered -= set(map(ids_of, run_reference_query(duck, "candidate_pairs")))
    costs, coverage = {}, {}
    for rule in [*predicates, *map("+".join, combinations(predicates, 2))]:
        key_counts = Counter(
            (record_id[0], key)
            for record_id in records
            for key in get_blocking_keys(record_id, rule)
        )
        distinct_keys = {key for _, key in key_counts}
        costs[rule] = sum(
            key_counts["messy", key] * key_counts["canonical", key]
            for key in distinct_keys
        )
        coverage[rule] = {
            (a, b)
            for a, b in uncovered
            if get_blocking_keys(a, rule) & get_blocking_keys(b, rule)
        }
    num_buildings, num_addresses = Counter(side for side, _ in records).values()
    eligible = [
        r for r in sorted(costs) if 0 < costs[r] <= 0.1 * num_buildings * num_addresses
    ]
    selected = {}
    while any(coverage[rule] & uncovered for rule in eligible):
        rule = max(
            eligible,
            key=lambda rule: Fraction(len(coverage[rule] & uncovered), costs[rule]),
        )
        selected[rule] = len(selected) + 1, len(coverage[rule] & uncovered)
        uncovered = uncovered - coverage[rule]

    expected = [
        (r, costs[r], len(coverage[r]), *selected.get(r, (None, None)))
        for r in sorted(costs)
    ]
    assert len(expected) == 78 and selected
    assert (
        sorted(widen_blocking(spark, data_dir, output_dir, max_uncovered=0).collect())
        == expected
    )
    store = TableStore(spark, output_dir)
    widened_model = LinkModel.from_document(store.load_document("widened_model"))
    assert widened_model.rules == (
        *DEFAULT_MODEL.rules,
        *(tuple(rule.split("+")) for rule in selected),
    )
    assert set(map(ids_of, store.read("uncovered_matches").collect())) == uncovered


def test_deduplicates_candidate_pairs_sharing_multiple_words(spark):
    rows = [
        (1, "7", "7 ELM ELM ST"),
        (2, "7", "7 ELM AVE"),
        (3, None, "ELM ST"),
        (4, "9", None),
    ]
    records_df = create_local_df(
        spark, rows, "gid bigint, house string, wording string"
    )
    rules = [("house", "word"), ("word",)]
    pairs_df = pair_candidates(records_df.where("gid = 1"), records_df, rules)
    assert sorted(pairs_df.select("canonical_id", "shared_keys").collect()) == [
        (1, 6),
        (2, 4),
        (3, 2),
    ]
    assert dict(count_candidates(records_df, records_df, rules).collect()) == {
        1: 3,
        2: 3,
        3: 3,
    }
