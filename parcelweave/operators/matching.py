"""Fuzzy join: find the highest-scoring canonical records for each messy record.

Block sizes are counted before joining. Typical tables then need a single join on the block keys.
If a rule would generate far more pairs than there are records, several optimizations give the same
result at lower cost: records are deduplicated, blocks are split as far as the threshold allows
(see ``pruning``), records with a near-perfect match are resolved first, and records with identical
text are pruned by location (see ``heaps``). With a trained model, most records find their best
candidates without joining the rule-based blocks (see ``likeness``).
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from parcelweave.functions import with_pushdown_barrier
from parcelweave.operators import skew
from parcelweave.operators.blocking import (
    CANONICAL,
    MESSY,
    block_entries,
    block_map,
    is_candidate,
    once_per_pair,
)
from parcelweave.operators.copies import DuplicateGroups
from parcelweave.operators.heaps import join_top_n_candidates
from parcelweave.operators.likeness import SimilarityBlocker
from parcelweave.operators.model import LINK_THRESHOLD, LinkModel
from parcelweave.operators.pruning import (
    derive_pruning_bounds,
    split_blocks,
    next_stricter_threshold,
    deduplicate_by_first_signature,
)
from parcelweave.operators.validation import require_columns
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize, materialize_result

LINK_COLUMNS = ("messy_id", "canonical_id", "confidence")
# A rule is over budget (see ``crowded_rules``) if it exceeds both the per-record and total limits.
PAIRS_PER_RECORD = 25
MIN_CROWDED_PAIRS = 5_000_000
# Number of block entries that one task can sort in memory.
_ENTRIES_PER_TASK = 500_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BlockJoin:
    """Block entries for both sides of a join, with their size and skew statistics."""

    messy: DataFrame
    canonical: DataFrame
    crowded_rules: frozenset[int]
    hot_work: float
    work: float
    rows: int

    def joined(self) -> DataFrame:
        sides = self.messy, self.canonical
        if self.hot_work:
            return skew.salted_join(
                *sides, ["block"], "inner", skew.count_rows_per_key(*sides, ["block"])
            )
        estimated_tasks = max(self.work / skew.TASK_WORK, self.rows / _ENTRIES_PER_TASK)
        num_partitions = skew.task_count(self.messy.sparkSession, estimated_tasks)
        left, right = (side.repartition(num_partitions, "block") for side in sides)
        # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
        return left.join(right.hint("merge"), "block")


def plan_block_join(
    messy: DataFrame,
    canonical: DataFrame,
    model: LinkModel,
    threshold: float | None = None,
    split_rules: Collection[int] = (),
) -> BlockJoin:
    """Build and count blocks, splitting those of ``split_rules`` as far as ``threshold`` allows."""
    bounds = derive_pruning_bounds(model.classifier, threshold) if split_rules else None

    def build_entries(records: DataFrame, side: str) -> DataFrame:
        require_columns(records, ("gid", *model.columns), side)
        entries = block_entries(_keyed(records, model), side)
        return (
            split_blocks(entries, side, model.rules, bounds, split_rules)
            if bounds
            else entries
        )

    left = build_entries(messy, MESSY)
    right = skew.prefilter_right_side(
        left, build_entries(canonical, CANONICAL), ["block"]
    )
    log.info(
        "counting blocks of the rules %s, %d of them split",
        model.rules,
        len(split_rules),
    )
    return _collect_block_stats(left, right)


def _exceeds_pair_budget(work: float, rows: int) -> bool:
    return work > max(PAIRS_PER_RECORD * rows, MIN_CROWDED_PAIRS)


def _collect_block_stats(left: DataFrame, right: DataFrame) -> BlockJoin:
    sizes = skew.count_rows_per_key(
        left.withColumnRenamed("messy_rule", "rule"),
        right.withColumnRenamed("canonical_rule", "rule"),
        ["rule", "block"],
    )
    stats = (
        sizes.groupBy("rule")
        .agg(
            expr("sum(left_rows + right_rows) AS rows"),
            F.sum(skew.join_cost()).alias("work"),
            F.sum(when(skew.join_cost() > skew.TILE_WORK, skew.join_cost())).alias(
                "hot_work"
            ),
        )
        .collect()
    )
    log.info("blocks: %s", stats)
    return BlockJoin(
        left,
        right,
        crowded_rules=frozenset(
            row.rule for row in stats if _exceeds_pair_budget(row.work, row.rows)
        ),
        hot_work=sum(row.hot_work or 0 for row in stats),
        work=sum(row.work for row in stats),
        rows=sum(row.rows for row in stats),
    )


def _keyed(records: DataFrame, model: LinkModel) -> DataFrame:
    """Return the ``block_map`` of ``records``, reusing precomputed block keys if present."""
    if "block_key" in records.columns:
        return records.select("rule", "block_key", "gid", *model.columns)
    return block_map(records.select("gid", *model.columns), model.rules)


def plan_threshold_join(
    messy: DataFrame, canonical: DataFrame, model: LinkModel, threshold: float | None
) -> BlockJoin:
    """Plan a block join, splitting the blocks of any rule that exceeds the pair budget."""
    plan = plan_block_join(messy, canonical, model)
    if plan.crowded_rules and derive_pruning_bounds(model.classifier, threshold):
        return plan_block_join(messy, canonical, model, threshold, plan.crowded_rules)
    return plan


def fold_copies(records: DataFrame, model: LinkModel) -> DuplicateGroups:
    """Group records that are duplicates on the model's columns."""
    return DuplicateGroups(model.view_of(records), model.columns)


def scores_above(
    joined: DataFrame,
    model: LinkModel,
    threshold: float | None,
    under_any_key: bool = False,
) -> DataFrame:
    """Score joined block entries, and keep the pairs strictly above ``threshold`` if one is given.

    Pairs are deduplicated to their first shared key. Set ``under_any_key`` to skip this when that
    key may have been excluded.
    """
    if under_any_key:
        pairs = joined.where("messy_block_key = canonical_block_key")
    else:
        pairs = once_per_pair(deduplicate_by_first_signature(joined), model.rules)
    if threshold is None:
        return model.classifier.score(pairs).select(*LINK_COLUMNS)
    scored = model.classifier.score(model.classifier.may_exceed(pairs, threshold))
    return scored.select(*LINK_COLUMNS).where(col("confidence") > threshold)


def rank_matches(scored: DataFrame, n: int) -> DataFrame:
    """Keep each messy record's top ``n`` pairs by ``match_rank``, breaking ties by lowest id."""
    window = Window.partitionBy("messy_id").orderBy(desc("confidence"), "canonical_id")
    ranked = scored.withColumn("match_rank", row_number().over(window))
    return ranked.where(col("match_rank") <= n)


def find_top_matches(
    messy: DataFrame,
    canonical: DataFrame,
    model: LinkModel,
    n: int = 1,
    threshold: float | None = None,
) -> DataFrame:
    """Return each messy record's top ``n`` ranked matches, above ``threshold`` if one is given."""
    blocker = SimilarityBlocker.under(model.classifier, threshold)
    if blocker and not skew.fits_broadcast(messy):
        return _find_top_matches_large(messy, canonical, model, n, threshold)
    # Learned rules almost always exceed the budget on large tables, so deduplicate before counting.
    if not (blocker and skew.input_bytes(messy) > skew.TASK_BYTES):
        plan = plan_block_join(messy, canonical, model)
        if not plan.crowded_rules:
            return rank_matches(scores_above(plan.joined(), model, threshold), n)
    return find_top_matches_deduplicated(messy, canonical, model, n, threshold)


def _find_top_matches_large(
    messy: DataFrame, canonical: DataFrame, model: LinkModel, n: int, threshold: float
) -> DataFrame:
    """Find top matches by similarity search first, as long as it stays within the pair budget.

    Deduplication and block counting run only for the messy records that remain unresolved.
    """
    for records, side in ((messy, MESSY), (canonical, CANONICAL)):
        require_columns(records, ("gid", *model.columns), side)

    def compute_matches() -> DataFrame:
        targets = materialize(_limit_duplicates(canonical, model, n))
        num_entries = len(model.rules) * (messy.count() + targets.count())
        budget = max(PAIRS_PER_RECORD * num_entries, MIN_CROWDED_PAIRS)

        def search_blocks(queries: DataFrame) -> DataFrame:
            return find_top_matches_deduplicated(queries, targets, model, n, threshold)

        sides = model.view_of(messy), targets
        return _search_by_similarity(
            *sides, model, n, threshold, search_blocks, budget, many=True
        )

    return materialize_result(messy.sparkSession, compute_matches)


def find_top_matches_deduplicated(
    messy: DataFrame,
    canonical: DataFrame,
    model: LinkModel,
    n: int,
    threshold: float | None,
) -> DataFrame:
    """Find top matches for tables with many duplicates on the model's columns."""
    groups, targets = run_concurrently(
        messy.sparkSession,
        lambda: fold_copies(messy, model),
        lambda: materialize(
            _limit_duplicates(_prefilter_canonical(messy, canonical, model), model, n)
        ),
    )
    base_plan = plan_block_join(groups.representatives, targets, model)

    def rank_pairs(plan: BlockJoin, cutoff: float | None) -> DataFrame:
        sides = plan.messy, plan.canonical
        pruned = plan.crowded_rules and join_top_n_candidates(
            *sides, model.classifier, n, cutoff
        )
        return rank_matches(scores_above(pruned or plan.joined(), model, cutoff), n)

    def search_blocks(
        queries: DataFrame, cutoff: float | None = threshold
    ) -> DataFrame:
        """Try stricter thresholds first, then retry only records with fewer than ``n`` matches."""
        plan = plan_block_join(queries, targets, model, cutoff, base_plan.crowded_rules)
        stricter_cutoff = next_stricter_threshold(model.classifier, cutoff)
        if not plan.crowded_rules or stricter_cutoff is None:
            return rank_pairs(plan, cutoff)
        matches = materialize(search_blocks(queries, stricter_cutoff))
        resolved = matches.where(col("match_rank") == n).select("messy_id")
        unresolved = materialize(queries.join(resolved.toDF("gid"), "gid", "left_anti"))
        plan = plan_block_join(
            unresolved, targets, model, cutoff, base_plan.crowded_rules
        )
        return matches.join(resolved, "messy_id", "left_semi").unionByName(
            rank_pairs(plan, cutoff)
        )

    def compute_matches() -> DataFrame:
        if not base_plan.crowded_rules:
            return rank_pairs(base_plan, threshold)
        sides = groups.representatives, targets
        return _search_by_similarity(
            *sides, model, n, threshold, search_blocks, base_plan.work
        )

    return groups.unfold(
        materialize_result(messy.sparkSession, compute_matches), "messy_id"
    )


def _search_by_similarity(
    queries: DataFrame,
    targets: DataFrame,
    model: LinkModel,
    n: int,
    threshold: float | None,
    search_blocks: Callable[[DataFrame], DataFrame],
    budget: float,
    many: bool = False,
) -> DataFrame:
    """Compute the ``search_blocks`` result in stages: close pairs, same house number, then blocks.

    A record advances to the next stage only if an unscored pair could still rank in its top ``n``.
    Stages that cost ``budget`` or more fall back to ``search_blocks``, as do records with hot keys.
    Set ``many`` for large inputs to search neighbor pairs first, which resolves most records.
    """
    blocker = SimilarityBlocker.under(model.classifier, threshold)
    classifier = model.classifier
    if not blocker:
        return search_blocks(queries)
    blanks = (records.where("house = ''") for records in (queries, targets))
    if "house" in model.columns and all(records.isEmpty() for records in blanks):
        blocker = SimilarityBlocker.under(classifier, threshold, blank_houses=False)

    def plan_join(
        entry_fn: Callable[[DataFrame, str], DataFrame], records: DataFrame
    ) -> BlockJoin:
        return _collect_block_stats(
            entry_fn(records, MESSY), entry_fn(targets, CANONICAL)
        )

    def rank_pairs(pairs: DataFrame, to_beat: Column) -> DataFrame:
        viable = classifier.may_exceed(pairs, to_beat)
        flagged = viable.withColumn(
            "allowed", with_pushdown_barrier(is_candidate(model.rules))
        )
        scored = classifier.score(flagged.where("allowed")).select(*LINK_COLUMNS)
        return materialize(rank_matches(scored.where(col("confidence") > threshold), n))

    def get_unresolved(
        records: DataFrame, matches: DataFrame, bound: Column
    ) -> DataFrame:
        nth = matches.where(col("match_rank") == n).selectExpr(
            "messy_id AS gid", "confidence"
        )
        df = records.where(bound > threshold).join(nth, "gid", "left")
        df = df.withColumn("to_beat", greatest("confidence", "to_beat"))
        return df.where(col("to_beat") <= bound).select(*records.columns)

    def merge_matches(*match_dfs: DataFrame) -> DataFrame:
        if len(match_dfs) == 1:
            return match_dfs[0]
        combined = reduce(DataFrame.unionByName, match_dfs).select(*LINK_COLUMNS)
        return rank_matches(combined.repartition("messy_id").distinct(), n)

    queries, prior_matches = queries.withColumn("to_beat", lit(threshold)), []
    if many and blocker.knows_neighbors:
        neighbors = plan_join(blocker.neighbor_entries, queries)
        if neighbors.work < budget and not _exceeds_pair_budget(
            neighbors.hot_work, neighbors.rows
        ):
            matches = rank_pairs(
                blocker.neighbors_only(neighbors.joined()), lit(threshold)
            )
            base_bound = blocker.best_beyond_neighbors()
            no_house_bound = lit(blocker.best_without_house())
            near_no_house = get_unresolved(
                blocker.near_houseless(queries, targets), matches, no_house_bound
            )
            extra = near_no_house.where(
                (col("to_beat") > base_bound) | (base_bound <= threshold)
            )
            queries = materialize(
                get_unresolved(queries, matches, base_bound).union(extra)
            )
            blocker = replace(blocker, neighbors_seen=True)
            prior_matches = [matches]

    close_plan = plan_join(blocker.close_entries, queries)
    skewed = None
    if close_plan.work >= budget:
        return merge_matches(*prior_matches, search_blocks(queries))
    if _exceeds_pair_budget(close_plan.hot_work, close_plan.rows):
        sizes = skew.count_rows_per_key(
            close_plan.messy, close_plan.canonical, ["block"]
        )
        hot_keys = materialize(
            sizes.where(skew.join_cost() > skew.TILE_WORK).select("block")
        )
        ids = materialize(
            skew.lookup_join(close_plan.messy, hot_keys, ["block"]).selectExpr(
                "messy_id gid"
            )
        )
        skewed, queries = (
            materialize(queries.join(ids, "gid", how)) for how in ("semi", "anti")
        )
        close_plan = plan_join(blocker.close_entries, queries)
    to_beat = col("messy_to_beat")
    matches = rank_pairs(
        blocker.once_per_pair(blocker.close_enough(close_plan.joined())), to_beat
    )
    needs_fallback, bound = blocker.best_elsewhere() > threshold, lit(
        blocker.best_elsewhere()
    )

    unresolved = materialize(
        get_unresolved(queries, matches, blocker.best_at_same_house())
    )
    if not unresolved.isEmpty():
        house_plan = _collect_block_stats(*blocker.house_entries(unresolved, targets))
        if house_plan.work < budget:
            candidates = blocker.within_street_reach(house_plan.joined())
            matches = merge_matches(
                matches, rank_pairs(blocker.once_per_pair(candidates), to_beat)
            )
        else:
            needs_fallback, bound = True, greatest(bound, blocker.best_at_same_house())
    if needs_fallback:
        matches = merge_matches(
            matches, search_blocks(materialize(get_unresolved(queries, matches, bound)))
        )
    return merge_matches(
        *prior_matches,
        matches if skewed is None else matches.unionByName(search_blocks(skewed)),
    )


def link(
    messy: DataFrame,
    canonical: DataFrame,
    model: LinkModel,
    threshold: float = LINK_THRESHOLD,
) -> DataFrame:
    """Return each messy record's best candidate, if it scores strictly above ``threshold``."""
    return find_top_matches(messy, canonical, model, 1, threshold).select(*LINK_COLUMNS)


def link_without_keys(
    messy: DataFrame,
    canonical: DataFrame,
    model: LinkModel,
    excluded: DataFrame,
    threshold: float = LINK_THRESHOLD,
) -> DataFrame:
    """Link without the ``excluded`` block keys; ``lost_key`` flags messy records that had one."""
    excluded = excluded.selectExpr("block_key", "true AS lost_key")
    queries = block_map(messy, model.rules)
    targets = skew.lookup_join(
        block_map(canonical, model.rules), excluded, ["block_key"], "left"
    )
    filtered_targets = skew.materialize_if_large(targets.where("lost_key IS NULL"))
    joined = skew.balanced_join(
        block_entries(queries, MESSY),
        block_entries(filtered_targets, CANONICAL),
        ["block"],
    )
    links = rank_matches(scores_above(joined, model, threshold, under_any_key=True), 1)
    affected = skew.lookup_join(queries, excluded, ["block_key"]).selectExpr(
        "gid AS messy_id", "lost_key"
    )
    flagged = links.join(affected.distinct(), "messy_id", "left")
    return flagged.select(*LINK_COLUMNS, "lost_key").fillna(False)


def find_pairs_above_threshold(
    messy: DataFrame, canonical: DataFrame, model: LinkModel, threshold: float | None
) -> DataFrame:
    """Return all candidates above ``threshold``. Deduplicate the inputs first to avoid fan-out."""
    plan = plan_threshold_join(messy, canonical, model, threshold)
    return scores_above(plan.joined(), model, threshold)


def _prefilter_canonical(
    messy: DataFrame, canonical: DataFrame, model: LinkModel
) -> DataFrame:
    """If ``messy`` is broadcastable, keep only canonical records that share a block key with it."""
    if not skew.fits_broadcast(messy):
        return canonical
    keys = block_map(messy, model.rules).select("block_key")
    return _keyed(canonical, model).join(keys, "block_key", "left_semi")


def _limit_duplicates(records: DataFrame, model: LinkModel, n: int) -> DataFrame:
    """Keep the ``n`` lowest ids per set of model column values, since ties go to the lowest id."""
    if n == 1:
        return (
            model.view_of(records)
            .groupBy(*model.columns)
            .agg(F.min("gid").alias("gid"))
        )
    rank = dense_rank().over(Window.partitionBy(*model.columns).orderBy("gid"))
    ranked = model.view_of(records).withColumn("_rank", rank)
    return ranked.where(col("_rank") <= n).drop("_rank").distinct()


def apply_links(messy_table: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``address_gid`` and ``match_confidence`` on every row, using null for unmatched rows.

    Any additional columns in ``links`` are set the same way.
    """
    renames = dict(zip(LINK_COLUMNS, ("gid", "address_gid", "match_confidence")))
    updates = links.withColumnsRenamed(renames)
    return messy_table.drop(*updates.drop("gid").columns).join(updates, "gid", "left")


def link_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return messy records whose link was ``added``, ``removed`` or ``moved`` to a new address."""
    before = old.select("messy_id", "canonical_id").toDF("gid", "old_address_gid")
    after = new.select(*LINK_COLUMNS).toDF("gid", "new_address_gid", "new_confidence")
    old_gid = col("old_address_gid")
    new_gid = col("new_address_gid")
    change = (
        when(old_gid.isNull(), "added")
        .when(new_gid.isNull(), "removed")
        .otherwise("moved")
    )
    return (
        before.join(after, "gid", "full")
        .where(~old_gid.eqNullSafe(new_gid))
        .select("gid", change.alias("link_change"), old_gid, new_gid, "new_confidence")
    )
