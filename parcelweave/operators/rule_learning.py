"""Select blocking rules that cover the labelled matches with the fewest candidate pairs.

See Bilenko, Kamath and Mooney, "Adaptive Blocking" (ICDM 2006). Costs are computed from block
sizes, so the pairs are never generated.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations, islice
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from parcelweave.functions import with_pushdown_barrier
from parcelweave.operators.blocking import (
    BASIC_PREDICATES,
    PER_WORD_PREDICATE,
    PREDICATES,
    Rule,
    agrees_on,
    blocking_words,
    parse_rule,
    rule_columns,
    rule_name,
)
from parcelweave.operators.skew import input_bytes, task_count
from parcelweave.session import run_concurrently
from parcelweave.sources.tables import arrow_batch, arrow_schema, create_local_df

SKETCH_BUCKETS = 8192
# Up to this input size, shuffling all block keys in a single aggregation is fastest.
MAX_BYTES_COUNTED_BY_KEY = 8 << 20
# Number of keys a task counts in memory at once.
KEYS_PER_TASK = 1_000_000

RULE_SELECTION_SCHEMA = "pick_no int, rule_name string, pairs bigint, newly_covered bigint, left_uncovered bigint"
_KEY_COLUMNS = ("rule_index", "key")
_WIDE_COUNT_TYPE = "decimal(19, 0)"
# Memory per record relative to one key. A task holds its records while sorting one rule's keys.
_RECORD_KEYS = 4
# With fewer rules than this, a record's keys are smaller than the record itself.
_MIN_FAMILY_RULES = 4
# Caps the list of hot values. Any beyond the cap are still counted in full, each by a single task.
_MAX_HOT_VALUES = 10_000
# Hash buckets per shard, kept low so that each task can pre-aggregate the value counts.
_VALUES_PER_SHARD = 64
# Number of Arrow batches a task processes at once.
_BATCHES_PER_TABLE = 8


@dataclass(frozen=True)
class RuleLimits:
    """Cost limit and stopping threshold for rule selection."""

    # Maximum fraction of all pairs one rule may generate, and maximum matches left uncovered.
    max_pair_share: float = 0.1
    max_uncovered: int = 5


class SelectedRule(NamedTuple):
    pick_no: int
    rule_name: str
    pairs: int
    newly_covered: int
    left_uncovered: int

    @property
    def rule(self) -> Rule:
        return parse_rule(self.rule_name)


def generate_candidate_rules(
    predicates: Iterable[str] = BASIC_PREDICATES,
) -> list[Rule]:
    """Return all rules made of one or two predicates."""
    names = sorted(predicates)
    return [*combinations(names, 1), *combinations(names, 2)]


def _explode_block_keys(
    records: DataFrame, rules: Sequence[Rule], *kept: str
) -> DataFrame:
    """Return one row per record and block key, including the ``kept`` columns.

    Each rule must have one or two predicates.
    """
    return reduce(DataFrame.union, _key_parts(records, rules, *kept))


def _key_parts(
    records: DataFrame, rules: Sequence[Rule], *kept: str
) -> list[DataFrame]:
    """Return the rows of ``_explode_block_keys`` as DataFrames with disjoint sets of rules.

    Each preserves the partitioning of ``records``. Predicate values are computed once and replaced
    by 64-bit hashes, which are much faster to group by than strings.
    """

    def explode_keys(rows: DataFrame, by_word: bool) -> Iterator[DataFrame]:
        rules_by_index = {
            index: rule
            for index, rule in enumerate(rules)
            if (PER_WORD_PREDICATE in rule) == by_word
        }
        if names := _distinct_predicates(rules_by_index.values()):
            values = (
                n if n == PER_WORD_PREDICATE else PREDICATES[n].text() for n in names
            )
            values_df = rows.select(*values, *kept).toDF(*names, *kept)
            hash_exprs = (
                f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in names
            )
            keys = ", ".join(
                f"{rule[0]} ^ shiftleft({rule[-1]}, 1)"
                for rule in rules_by_index.values()
            )
            hashed_df = values_df.selectExpr(*hash_exprs, *kept)
            exploded_df = hashed_df.selectExpr(f"posexplode(array({keys}))", *kept)
            yield exploded_df.selectExpr(
                f"array({', '.join(map(str, rules_by_index))})[pos]", "col", *kept
            )

    key_dfs = list(explode_keys(records, by_word=False))
    if PER_WORD_PREDICATE in _distinct_predicates(rules):
        key_dfs += explode_keys(
            records.withColumn(PER_WORD_PREDICATE, explode(blocking_words())),
            by_word=True,
        )
    return [df.toDF(*_KEY_COLUMNS, *kept).dropna() for df in key_dfs]


def _distinct_predicates(rules: Iterable[Rule]) -> list[str]:
    return sorted(set().union(*rules))


def _sum_by_rule(
    rows: DataFrame, rules: Sequence[Rule], amount: Column, output_col: str
) -> DataFrame:
    """Sum ``amount`` per ``rule_name``, returning zero for rules missing from ``rows``."""
    indexed_names = enumerate(map(rule_name, rules))
    names_df = create_local_df(
        rows.sparkSession, indexed_names, "rule_index int, rule_name string"
    )
    totals_df = rows.groupBy("rule_index").agg(F.sum(amount).alias(output_col))
    return names_df.join(totals_df, "rule_index", "left").select(
        "rule_name", zeroifnull(output_col).alias(output_col)
    )


def count_pairs(
    messy: DataFrame, canonical: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count the candidate ``pairs`` of each rule, once per shared block key.

    Counts are decimals because they can overflow 64 bits.

    A record's keys are much larger than the record, and most are too rare for map-side aggregation.
    Large tables are therefore shuffled once per rule family, and the keys are generated and counted
    after the shuffle. Predicate values are computed once per record for all families.
    """
    columns = rule_columns(rules)
    records = messy.select(*columns, lit(True).alias("is_messy")).union(
        canonical.select(*columns, lit(False))
    )
    count_dfs, remaining_rules = [], list(dict.fromkeys(rules))
    if input_bytes(records) > MAX_BYTES_COUNTED_BY_KEY:
        families = {}
        for family, shard_key in _predicate_families().items():
            family_rules = [
                rule for rule in remaining_rules if not set(family).isdisjoint(rule)
            ]
            if len(family_rules) >= _MIN_FAMILY_RULES:
                shard_col = f"{family[0]}_home"
                families[shard_col] = family_rules
                records = records.withColumn(shard_col, shard_key)
                remaining_rules = [
                    rule for rule in remaining_rules if rule not in family_rules
                ]
        if families:
            count_dfs = _count_pairs_by_family(records, families)
    if remaining_rules:
        count_dfs.append(
            _pairs_by_rule(
                _explode_block_keys(records, remaining_rules, "is_messy"),
                remaining_rules,
            )
        )
    zero_counts = ((rule_name(rule), 0) for rule in rules)
    count_dfs.append(
        create_local_df(
            messy.sparkSession, zero_counts, "rule_name string, pairs bigint"
        )
    )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("rule_name")
        .agg(F.sum("pairs").alias("pairs"))
    )


def rule_costs(
    messy: DataFrame, canonical: DataFrame, rules: Sequence[Rule]
) -> dict[str, int]:
    """Collect ``count_pairs`` into a dict keyed by rule name."""
    return {
        name: int(pairs)
        for name, pairs in count_pairs(messy, canonical, rules).collect()
    }


def _predicate_value(name: str) -> Column:
    """Return a predicate's value as one column. Grid cells are hashes rather than strings."""
    first, *rest = values = PREDICATES[name].values()
    return (
        when(reduce(and_, map(isnotnull, values)), xxhash64(*values)) if rest else first
    )


def _hash_or_null(name: str) -> Column:
    if name == PER_WORD_PREDICATE:
        return transform(name, lambda word: xxhash64(word))
    return when(isnotnull(name), xxhash64(name))


def _predicate_families() -> dict[tuple[str, ...], Column]:
    """Map each predicate family to a shard key shared by records that agree on any member."""
    return {
        ("cell", "area"): _predicate_value("area"),
        ("shifted_cell",): _predicate_value("shifted_cell"),
        ("text", "prefix7", "first_word"): substring_index(
            PREDICATES["prefix7"].text(), " ", 1
        ),
        ("house",): PREDICATES["house"].text(),
        ("street", "prefix5", "prefix3"): PREDICATES["prefix3"].text(),
        ("sound",): PREDICATES["sound"].text(),
    }


def _count_pairs_by_family(
    records: DataFrame, families: Mapping[str, Sequence[Rule]]
) -> list[DataFrame]:
    """Return partial pair counts per rule, to be summed by the caller.

    ``families`` maps each shard key column to its rules. Every block key of a family belongs to one
    value of that column. Values too frequent for one task fall back to ``_pairs_by_rule``.
    """
    records_per_task = max(KEYS_PER_TASK // _RECORD_KEYS, 1)
    shards = task_count(records.sparkSession, records.count() / records_per_task)
    num_buckets = shards * _VALUES_PER_SHARD
    bucketed_df = records.withColumns(
        {
            shard_col: pmod(_hash_or_null(shard_col), num_buckets)
            for shard_col in families
        }
    )
    frequent_df = _value_counts(bucketed_df.select(*families)).where(
        col("count") > records_per_task
    )
    hot_rows = frequent_df.orderBy(desc("count")).take(_MAX_HOT_VALUES)
    count_dfs, non_skewed_df = [], bucketed_df
    for shard_col, rules in families.items():
        if hot_values := [row.value for row in hot_rows if row.home == shard_col]:
            is_hot = col(shard_col).isin(hot_values)
            count_dfs.append(
                _pairs_by_rule(
                    _explode_block_keys(bucketed_df.where(is_hot), rules, "is_messy"),
                    rules,
                )
            )
            non_skewed_df = non_skewed_df.withColumn(
                shard_col, when(~is_hot, col(shard_col))
            )
    return [*count_dfs, _count_pairs_by_shard(non_skewed_df, families, shards)]


def _value_counts(shard_keys_df: DataFrame) -> DataFrame:
    """Count each non-null ``value`` of every column in one pass. ``home`` holds the column name."""
    schema = "home string, value bigint, count bigint"
    batch_schema = arrow_schema(schema)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            for shard_col in table.column_names:
                values, counts = table[shard_col].drop_null().value_counts().flatten()
                yield arrow_batch(
                    batch_schema, {"value": values, "count": counts}, home=shard_col
                )

    partial_counts_df = shard_keys_df.mapInArrow(count_values, schema)
    return partial_counts_df.groupBy("home", "value").agg(F.sum("count").alias("count"))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    while chunk := list(islice(batches, _BATCHES_PER_TABLE)):
        yield pa.Table.from_batches(chunk)


def _count_pairs_by_shard(
    records: DataFrame, families: Mapping[str, Sequence[Rule]], shards: int
) -> DataFrame:
    """Count ``pairs`` per ``rule_name`` in each shard of a family, without exploding the keys.

    Shuffle cost depends far more on rows than on bytes, so each shard's records are packed into
    batches: a matrix of predicate hashes (0 for null) plus the lists of hashed words.
    """
    rules_by_family = {
        shard_col: {rule_name(rule): rule for rule in rules}
        for shard_col, rules in families.items()
    }
    required_cols = {
        shard_col: [*_distinct_predicates(rules), "is_messy"]
        for shard_col, rules in families.items()
    }
    matrix_cols = {
        shard_col: [
            name for name in required_cols[shard_col] if name != PER_WORD_PREDICATE
        ]
        for shard_col in families
    }
    schema = "home string, shard bigint, codes binary, words array<array<bigint>>"
    batch_schema = arrow_schema(schema)

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            for shard_col, names in matrix_cols.items():
                shard_ids = table[shard_col].drop_null().to_numpy() % shards
                order = np.flatnonzero(table[shard_col].is_valid())[
                    np.argsort(shard_ids)
                ]
                nonempty_shards, sizes = np.unique(shard_ids, return_counts=True)
                codes = np.column_stack([table[name].fill_null(0) for name in names])[
                    order
                ]
                chunks = np.split(codes, np.cumsum(sizes))[:-1]
                columns = {
                    "shard": nonempty_shards,
                    "codes": [chunk.tobytes() for chunk in chunks],
                }
                if PER_WORD_PREDICATE in required_cols[shard_col]:
                    words = table[PER_WORD_PREDICATE].combine_chunks().take(order)
                    columns["words"] = pa.ListArray.from_arrays(
                        np.cumsum([0, *sizes]), words
                    )
                yield arrow_batch(batch_schema, columns, home=shard_col)

    def count_shard_pairs(shard_table: pa.Table) -> pa.Table:
        shard_col = shard_table["home"][0].as_py()
        matrix = np.frombuffer(b"".join(shard_table["codes"].to_pylist()), np.int64)
        codes = dict(
            zip(
                matrix_cols[shard_col],
                matrix.reshape(-1, len(matrix_cols[shard_col])).T.copy(),
            )
        )
        words = shard_table["words"].combine_chunks().flatten()
        pair_counts = [
            _count_shared_keys(rule, codes, words)
            for rule in rules_by_family[shard_col].values()
        ]
        return pa.table(
            {"rule_name": list(rules_by_family[shard_col]), "pairs": pair_counts}
        )

    names = _distinct_predicates(rule for rules in families.values() for rule in rules)
    values = (_predicate_value(name).alias(name) for name in names)
    counts_df = (
        records.select(*values, col("is_messy").cast("long"), *families)
        .withColumns({name: _hash_or_null(name) for name in names})
        .mapInArrow(pack_records, schema)
        .repartition(
            task_count(records.sparkSession, shards * len(families)), "home", "shard"
        )
        .groupBy("home", "shard")
        .applyInArrow(count_shard_pairs, "rule_name string, pairs bigint")
    )
    return counts_df.withColumn("pairs", col("pairs").cast(_WIDE_COUNT_TYPE))


def _count_shared_keys(
    rule: Rule, codes: Mapping[str, np.ndarray], words: pa.ListArray
) -> int:
    """Count messy-canonical record pairs under ``rule``, once per shared block key."""
    *key_parts, is_messy = (
        codes[name] for name in (*rule, "is_messy") if name != PER_WORD_PREDICATE
    )
    if PER_WORD_PREDICATE in rule:
        record_indices = words.value_parent_indices().to_numpy()
        key_parts = [
            words.flatten().to_numpy(),
            *(part[record_indices] for part in key_parts),
        ]
        is_messy = is_messy[record_indices]
    keys = reduce(lambda key, part: key ^ (part << 1), key_parts)
    not_null = reduce(and_, (part != 0 for part in key_parts))
    # Encode the side in the lowest bit so that one sort makes a key's two counts adjacent.
    tagged_keys, counts = np.unique(
        (keys << 1 | is_messy)[not_null], return_counts=True
    )
    shared_indices = np.flatnonzero(np.diff(tagged_keys >> 1) == 0)
    return int(counts[shared_indices] @ counts[shared_indices + 1])


def _pairs_by_rule(keys: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``pairs`` per ``rule_name`` from the ``_explode_block_keys`` output for both sides."""
    block_sizes_df = keys.groupBy(*keys.drop("is_messy").columns).agg(
        expr("count_if(is_messy) AS left_rows"),
        expr("count_if(NOT is_messy) AS right_rows"),
    )
    left_rows = col("left_rows")
    right_rows = col("right_rows")
    return (
        block_sizes_df.where((left_rows > 0) & (right_rows > 0))
        .groupBy("rule_index")
        .agg(F.sum(left_rows.cast(_WIDE_COUNT_TYPE) * right_rows).alias("pairs"))
        .select(
            lit(list(map(rule_name, rules)))[col("rule_index")].alias("rule_name"),
            "pairs",
        )
    )


def estimate_pairs(
    messy: DataFrame, canonical: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Compute ``estimated_pairs`` per rule as the inner product of the two sides' count sketches.

    Each task shuffles at most ``SKETCH_BUCKETS`` counters per rule, regardless of key cardinality
    (Cormode and Garofalakis, "Sketching Streams Through the Net", VLDB 2005).
    """

    def build_sketch_updates(
        records: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        key_hash = xxhash64(*_KEY_COLUMNS)
        sign = when(key_hash < 0, -1).otherwise(1)
        bucket = pmod(key_hash, SKETCH_BUCKETS).alias("bucket")
        return _explode_block_keys(records, rules).select(
            "rule_index", bucket, sign.alias(side), lit(0).alias(other_side)
        )

    sketches_df = (
        build_sketch_updates(messy, "left", "right")
        .unionByName(build_sketch_updates(canonical, "right", "left"))
        .groupBy("rule_index", "bucket")
        .agg((F.sum("left").cast("double") * F.sum("right")).alias("product"))
    )
    estimates_df = _sum_by_rule(sketches_df, rules, col("product"), "estimated_pairs")
    return estimates_df.withColumn(
        "estimated_pairs", floor(greatest("estimated_pairs", lit(0.0)))
    )


def count_agreement_patterns(matches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``matches`` grouped by the set of ``predicates`` they agree on."""
    agreed_predicates = (
        when(agrees_on((name,)), name) for name in _distinct_predicates(rules)
    )
    patterns = matches.groupBy(
        array_compact(array(*agreed_predicates)).alias("predicates")
    )
    return patterns.agg(F.count("*").alias("matches"))


def compute_rule_coverage(
    messy: DataFrame, canonical: DataFrame, matches: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return ``pairs``, ``pair_share`` (fraction of all pairs) and ``matches_covered`` per rule."""
    total_pairs = float(messy.count() * canonical.count())
    exploded_rules = posexplode(lit([list(rule) for rule in rules])).alias(
        "rule_index", "rule"
    )
    covered_patterns_df = (
        count_agreement_patterns(matches, rules)
        .select("*", exploded_rules)
        .where(size(array_except("rule", "predicates")) == 0)
    )
    coverage_df = _sum_by_rule(
        covered_patterns_df, rules, col("matches"), "matches_covered"
    )
    return (
        count_pairs(messy, canonical, rules)
        .join(coverage_df, "rule_name")
        .select(
            "rule_name",
            col("pairs").try_cast("bigint"),
            (col("pairs").cast("double") / max(total_pairs, 1.0)).alias("pair_share"),
            "matches_covered",
        )
    )


@dataclass(frozen=True)
class RuleStats:
    """Pair counts per rule, match counts per agreement pattern, and the total number of pairs.
    These are enough to select rules under any limits without rescanning the tables."""

    costs: Mapping[str, int]
    patterns: Mapping[frozenset, int]
    all_pairs: int

    def pick(self, rules: Sequence[Rule], limits: RuleLimits) -> list[SelectedRule]:
        """Greedily select rules by newly covered matches per pair, breaking ties alphabetically."""
        costs, uncovered, selected = self.costs, dict(self.patterns), []
        eligible = [
            name
            for name in sorted(map(rule_name, rules))
            if costs[name] and costs[name] / self.all_pairs <= limits.max_pair_share
        ]
        while sum(uncovered.values()) > limits.max_uncovered:
            gains = {
                name: gain
                for name in eligible
                if (gain := _count_covered_matches(uncovered, name))
            }
            if not gains:
                break
            name = max(gains, key=lambda name: Fraction(gains[name], costs[name]))
            predicates = set(parse_rule(name))
            uncovered = {
                pattern: n
                for pattern, n in uncovered.items()
                if not pattern >= predicates
            }
            num_uncovered = sum(uncovered.values())
            selected.append(
                SelectedRule(
                    len(selected) + 1, name, costs[name], gains[name], num_uncovered
                )
            )
        return selected

    def indispensable(self, selections: Sequence[SelectedRule]) -> tuple[Rule, ...]:
        """Return the selected rules, pruning any whose matches the remaining rules also cover."""

        def get_covered_patterns(rules: Sequence[Rule]) -> set[frozenset]:
            return {
                pattern
                for pattern in self.patterns
                if any(map(pattern.issuperset, rules))
            }

        rules = [selection.rule for selection in selections]
        for selection in sorted(selections, key=lambda selection: selection.pairs):
            other_rules = [rule for rule in rules if rule != selection.rule]
            rules = (
                other_rules
                if get_covered_patterns(other_rules) == get_covered_patterns(rules)
                else rules
            )
        return tuple(rules)

    def covered_by(self, name: str) -> int:
        return _count_covered_matches(self.patterns, name)


def _count_covered_matches(patterns: Mapping[frozenset, int], name: str) -> int:
    return sum(
        count
        for pattern, count in patterns.items()
        if pattern.issuperset(parse_rule(name))
    )


def measure_rules(
    messy: DataFrame,
    canonical: DataFrame,
    matches: DataFrame,
    rules: Sequence[Rule],
    costs: Mapping[str, int] | None = None,
) -> RuleStats:
    """Compute statistics for ``rules`` on the full tables, without deduplicating records.

    Pass precomputed ``rule_costs`` as ``costs`` to avoid recomputing them.
    """
    pair_counts, patterns, messy_count, canonical_count = run_concurrently(
        messy.sparkSession,
        lambda: costs or rule_costs(messy, canonical, rules),
        lambda: count_agreement_patterns(matches, rules).collect(),
        messy.count,
        canonical.count,
    )
    return RuleStats(
        {name: pair_counts[name] for name in map(rule_name, rules)},
        {frozenset(predicates): count for predicates, count in patterns},
        messy_count * canonical_count,
    )
