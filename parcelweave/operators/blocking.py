"""Blocking: compare only records that share a blocking key, avoiding a full cross join.

Records have a ``gid`` and the columns their blocking rules require. Pairs contain the columns of
both records, prefixed with ``messy_`` and ``canonical_``, with ``gid`` renamed to ``id``.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from parcelweave.functions.text import null_if_empty, soundex
from parcelweave.operators.skew import (
    balanced_join,
    fits_broadcast,
    count_rows_per_key,
    lookup_join,
    materialize_if_large,
    prefilter_by_keys,
)

MESSY, CANONICAL = "messy", "canonical"
CELLS_PER_DEGREE = 1000
_MAX_INCLUSION_EXCLUSION_RULES = 4


@dataclass(frozen=True)
class Predicate:
    """A blocking predicate: ``derive`` must return equal, non-null values for all ``columns``."""

    columns: tuple[str, ...]
    derive: Callable[[Column], Column] = null_if_empty

    def values(self, prefix: str = "") -> list[Column]:
        return [self.derive(col(prefix + name)) for name in self.columns]

    def text(self, prefix: str = "") -> Column:
        return _concat_key_parts(
            [value.cast("string") for value in self.values(prefix)]
        )


# Predicates for blocking rules. Each depends on a single record, so keys stay valid as tables grow.
BASIC_PREDICATES = {
    "cell": Predicate(
        ("lat", "lng"), lambda degrees: floor(CELLS_PER_DEGREE * degrees)
    ),
    "direction": Predicate(("direction",)),
    "house": Predicate(("house",)),
    "prefix3": Predicate(("street",), lambda street: substring(street, 1, 3)),
    "prefix5": Predicate(("street",), lambda street: substring(street, 1, 5)),
    "sound": Predicate(("street",), soundex),
    "street": Predicate(("street",)),
    "street_type": Predicate(("street_type",)),
}
# A coarser grid and an offset grid catch neighbors on opposite sides of a cell boundary.
GRID_PREDICATES = {
    "area": Predicate(
        ("lat", "lng"), lambda degrees: floor(CELLS_PER_DEGREE * degrees / 3)
    ),
    "shifted_cell": Predicate(
        ("lat", "lng"), lambda degrees: floor(CELLS_PER_DEGREE * degrees + 0.5)
    ),
}
# These do not use parsed components, so they still work on addresses that fail to parse.
WORD_PREDICATES = {
    "first_word": Predicate(("wording",), lambda text: substring_index(text, " ", 1)),
    "prefix7": Predicate(("wording",), lambda text: substring(text, 1, 7)),
    "text": Predicate(("wording",)),
    "word": Predicate(("wording",), lambda text: array_distinct(split(text, " "))),
}
PREDICATES = BASIC_PREDICATES | GRID_PREDICATES | WORD_PREDICATES
# The only array-valued predicate. It emits one key per element and matches if any key is shared.
PER_WORD_PREDICATE = "word"

# A blocking rule lists the names of predicates that must all match.
Rule = tuple[str, ...]


def _concat_key_parts(parts: Sequence[Column]) -> Column:
    """Concatenate key parts with colons, returning null if any part is null."""
    return concat(
        parts[0], *(token for part in parts[1:] for token in (lit(":"), part))
    )


def rule_name(rule: Rule) -> str:
    return "+".join(rule)


def parse_rule(name: str) -> Rule:
    return tuple(name.split("+"))


def rule_columns(rules: Iterable[Rule]) -> list[str]:
    """Return the record columns required by the given rules."""
    return sorted(
        {name for rule in rules for pred in rule for name in PREDICATES[pred].columns}
    )


def blocking_words(prefix: str = "") -> Column:
    return PREDICATES[PER_WORD_PREDICATE].values(prefix)[0]


def _shared_words() -> Column:
    return array_intersect(blocking_words(f"{MESSY}_"), blocking_words(f"{CANONICAL}_"))


def rule_keys(rules: Sequence[Rule]) -> Column:
    """Return an array of nullable blocking keys, e.g. ``1:120:STA`` for the first rule."""
    numbered_rules = list(enumerate(rules, 1))
    scalar_keys = array(
        *(
            _rule_key(*item)
            for item in numbered_rules
            if PER_WORD_PREDICATE not in item[1]
        )
    )
    return concat(
        scalar_keys,
        *(
            _word_keys(*item)
            for item in numbered_rules
            if PER_WORD_PREDICATE in item[1]
        ),
    )


@cache
def _rule_key(number: int, rule: Rule, prefix: str = "") -> Column:
    parts = (
        PREDICATES[pred].text(prefix) for pred in rule if pred != PER_WORD_PREDICATE
    )
    return _concat_key_parts([lit(str(number)), *parts])


def _word_keys(number: int, rule: Rule) -> Column:
    keys = transform(
        blocking_words(),
        lambda word: _concat_key_parts([_rule_key(number, rule), word]),
    )
    return coalesce(keys, array())


@cache
def agrees_on(rule: Rule) -> Column:
    """Return whether a pair shares a blocking key under ``rule``. The result is never null."""
    conditions = (
        (
            arrays_overlap(messy, canonical)
            if pred == PER_WORD_PREDICATE
            else messy == canonical
        )
        for pred in rule
        for messy, canonical in zip(
            *(PREDICATES[pred].values(f"{s}_") for s in (MESSY, CANONICAL))
        )
    )
    return coalesce(reduce(and_, conditions), lit(False))


def is_candidate(rules: Sequence[Rule]) -> Column:
    """Return whether a pair shares a blocking key under any rule."""
    # Use coalesce to short-circuit. With OR, Spark would compute every rule's values up front.
    return coalesce(*(when(agrees_on(rule), True) for rule in rules), lit(False))


def as_side(records: DataFrame, side: str) -> DataFrame:
    """Prefix every column with ``side``, renaming ``gid`` to ``<side>_id``."""
    return records.toDF(
        *(f"{side}_{'id' if name == 'gid' else name}" for name in records.columns)
    )


def block_map(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Explode records to one row per blocking key, adding ``block_key`` and its ``rule`` index."""
    keyed_df = records.select(explode(rule_keys(rules)).alias("block_key"), "*")
    rule_index_expr = "int(substring_index(block_key, ':', 1)) - 1 AS rule"
    return keyed_df.where("block_key IS NOT NULL").selectExpr(rule_index_expr, "*")


def block_entries(keyed_df: DataFrame, side: str) -> DataFrame:
    """Prepare a ``block_map`` for a join on ``block``, a hash that sorts faster than strings."""
    return as_side(keyed_df, side).withColumn("block", xxhash64(f"{side}_block_key"))


def once_per_pair(pairs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Deduplicate joined ``block_entries``, keeping the row for each pair's first shared key.

    This also removes hash collisions and does not shuffle the pairs.
    """
    first_rule = coalesce(
        *(when(agrees_on(rule), index) for index, rule in enumerate(rules))
    )
    entry_columns = (
        f"{side}_{name}"
        for side in (MESSY, CANONICAL)
        for name in ("rule", "block_key")
    )
    pairs = pairs.where(col("messy_rule") == first_rule)
    for index, rule in enumerate(rules):
        if PER_WORD_PREDICATE in rule:
            first_key = _concat_key_parts(
                [_rule_key(index + 1, rule, f"{MESSY}_"), array_min(_shared_words())]
            )
            is_first_key = col("messy_block_key") == first_key
            pairs = pairs.where((col("messy_rule") != index) | is_first_key)
    return pairs.drop("block", *entry_columns)


def block_sizes(
    messy: DataFrame, canonical: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count the ``buildings`` and ``addresses`` for each ``block_key``."""
    sizes = count_rows_per_key(
        block_map(messy, rules), block_map(canonical, rules), ["block_key"]
    )
    return sizes.toDF("block_key", "buildings", "addresses")


def pair_candidates(
    messy: DataFrame, canonical: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the distinct pairs that share a blocking key, with a ``shared_keys`` count."""
    joined_df = balanced_join(
        block_entries(block_map(messy, rules), MESSY),
        block_entries(block_map(canonical, rules), CANONICAL),
        ["block"],
    )
    shared_key_count = sum(
        when(
            agrees_on(rule), size(_shared_words()) if PER_WORD_PREDICATE in rule else 1
        ).otherwise(0)
        for rule in rules
    )
    return once_per_pair(joined_df, rules).withColumn("shared_keys", shared_key_count)


def count_candidates(
    messy: DataFrame, canonical: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return ``gid`` and a ``candidates`` count for each messy record with a blocking key.

    For a small number of single-key rules, counts are computed from block sizes by
    inclusion-exclusion, without generating pairs.
    """
    if len(rules) > _MAX_INCLUSION_EXCLUSION_RULES or any(
        PER_WORD_PREDICATE in rule for rule in rules
    ):
        zero_counts = block_map(messy, rules).selectExpr("gid", "0 AS found")
        pair_counts = pair_candidates(messy, canonical, rules).selectExpr(
            "messy_id", "1"
        )
        return (
            zero_counts.union(pair_counts)
            .groupBy("gid")
            .agg(F.sum("found").alias("candidates"))
        )
    subsets = [
        subset for n in range(1, len(rules) + 1) for subset in combinations(rules, n)
    ]
    combined_rules = [tuple(sorted(set().union(*subset))) for subset in subsets]
    sign = lit([1 if len(subset) % 2 else -1 for subset in subsets])[col("rule")]
    sizes = block_map(canonical, combined_rules).groupBy("block_key").count()
    messy_keys = block_map(messy, combined_rules).select("gid", "rule", "block_key")
    return (
        lookup_join(messy_keys, sizes, ["block_key"], "left")
        .groupBy("gid")
        .agg(F.sum(sign * zeroifnull("count")).alias("candidates"))
    )


def attach_records(
    pairs: DataFrame, messy: DataFrame, canonical: DataFrame
) -> DataFrame:
    """Join both records onto ``messy_id, canonical_id`` pairs, dropping pairs with unknown ids."""

    def join_side(df: DataFrame, records: DataFrame, side: str) -> DataFrame:
        if not fits_broadcast(df):
            records = prefilter_by_keys(records, "gid", df.select(f"{side}_id"))
        return lookup_join(df, as_side(records, side), [f"{side}_id"])

    return join_side(
        materialize_if_large(join_side(pairs, messy, MESSY)), canonical, CANONICAL
    )
