"""Sample record pairs for labelling without generating all pairs.

Records are assigned to seeded hash buckets and joined on the bucket, so all pairs in a block are
equally likely to be sampled, and the join output is near the target size regardless of block sizes.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64

from parcelweave.operators.blocking import (
    CANONICAL,
    MESSY,
    Rule,
    block_entries,
    block_map,
    count_candidates,
    is_candidate,
    rule_name,
)
from parcelweave.operators.labels import PAIR_KEYS
from parcelweave.operators.rule_learning import rule_costs
from parcelweave.operators.skew import fits_broadcast, prefilter_by_keys
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize

SAMPLE_SIZE = 75_000
_OVERSAMPLING_FACTOR = 1.5
_RETRY_FACTOR = 3
# Large tables are downsampled to about this many records per requested pair before the join.
_RECORDS_PER_PAIR = 20
_MATCH_ALL_RULE: Rule = ()


class _SamplePool(NamedTuple):
    pairs: DataFrame
    size: int


def sample_pairs(
    messy: DataFrame,
    canonical: DataFrame,
    rules: Sequence[Rule],
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    costs: Mapping[str, int] | None = None,
) -> DataFrame:
    """Sample ``size`` distinct pairs, half of them ``likely`` (sharing a key under ``rules``).

    A uniform sample contains almost no matches, hence the likely stratum, to which all rules
    contribute about equally. If either stratum has too few pairs, the other makes up the shortfall.
    Pass precomputed ``rule_costs`` as ``costs`` to avoid recomputing them.
    """
    spark = messy.sparkSession
    *row_counts, pair_counts = run_concurrently(
        spark,
        messy.count,
        canonical.count,
        lambda: costs or rule_costs(messy, canonical, rules),
    )
    pair_counts = {name: pair_counts[name] for name in map(rule_name, rules)}

    def sample_by_rules(
        sampling_rules: Sequence[Rule], rates: Sequence[float]
    ) -> DataFrame:
        shares = [
            _RECORDS_PER_PAIR * size / max(row_count, 1) for row_count in row_counts
        ]
        return _bucket_join(messy, canonical, sampling_rules, rates, shares, seed)

    def sample_likely(target_size: int) -> _SamplePool:
        totals = [float(pair_counts[rule_name(rule)]) for rule in rules]
        return _sample_until_size(
            lambda rates: sample_by_rules(rules, rates).where(is_likely).distinct(),
            totals,
            target_size,
        )

    def sample_unlikely(target_size: int) -> _SamplePool:
        total = math.prod(row_counts) - sum(pair_counts.values())
        if 2 * total < math.prod(row_counts):
            # Overlapping rules double-count pairs, so blocks this large require an exact count.
            counts_df = count_candidates(messy, canonical, rules)
            num_candidates = counts_df.agg(
                F.sum(col("candidates").cast("decimal(38, 0)"))
            ).first()[0]
            total = math.prod(row_counts) - int(num_candidates or 0)
        is_unlikely = ~is_likely & lit(total > 0)
        return _sample_until_size(
            lambda rates: sample_by_rules([_MATCH_ALL_RULE], rates).where(is_unlikely),
            [total],
            target_size,
        )

    is_likely, half = is_candidate(rules), size // 2
    likely_pool, unlikely_pool = run_concurrently(
        spark, lambda: sample_likely(half), lambda: sample_unlikely(size - half)
    )
    if likely_pool.size < half:
        unlikely_pool = sample_unlikely(size - likely_pool.size)
    elif unlikely_pool.size < size - half:
        likely_pool = sample_likely(size - unlikely_pool.size)
    likely_quota = min(likely_pool.size, max(half, size - unlikely_pool.size))

    def take_sample(pool: _SamplePool, quota: int) -> DataFrame:
        return pool.pairs.orderBy(xxhash64(*PAIR_KEYS, lit(seed)), *PAIR_KEYS).limit(
            quota
        )

    sample_df = take_sample(likely_pool, likely_quota).unionByName(
        take_sample(unlikely_pool, size - likely_quota)
    )
    return sample_df.withColumn("likely", is_likely)


def _sample_until_size(
    sample_fn: Callable[[Sequence[float]], DataFrame],
    totals: Sequence[float],
    size: int,
) -> _SamplePool:
    """Resample at increasing rates until there are ``size`` pairs or all pairs are included."""
    target_size = _OVERSAMPLING_FACTOR * max(size, 1)
    while True:
        quota = _per_rule_quota(totals, target_size)
        rates = [min(1.0, quota / max(total, 1)) for total in totals]
        pairs_df = materialize(sample_fn(rates))
        pool = _SamplePool(pairs_df, pairs_df.count())
        if pool.size >= size or min(rates) == 1:
            return pool
        target_size *= _RETRY_FACTOR


def _per_rule_quota(totals: Sequence[float], target_size: float) -> float:
    """Return the quota per rule, redistributing the shortfall from rules with too few pairs."""
    smallest, *rest = sorted(totals)
    if not rest or smallest >= target_size / len(totals):
        return target_size / len(totals)
    return _per_rule_quota(rest, target_size - smallest)


def _bucket_join(
    messy: DataFrame,
    canonical: DataFrame,
    rules: Sequence[Rule],
    rates: Sequence[float],
    shares: Sequence[float],
    seed: int,
) -> DataFrame:
    """Sample each rule's pairs with a probability of at least that rule's rate."""
    sample_fractions = [
        [min(1.0, max(share, math.sqrt(rate))) for rate in rates] for share in shares
    ]
    bucket_counts = [
        max(1, math.floor(a * b / rate)) for a, b, rate in zip(*sample_fractions, rates)
    ]

    def lookup_by_rule(values: Sequence[float]) -> Column:
        return lit(list(values))[col("rule")]

    def sample_and_bucket(
        records: DataFrame, side: str, fractions: Sequence[float]
    ) -> DataFrame:
        def hash_mod(purpose: str, modulus: Column | int) -> Column:
            return pmod(
                xxhash64("gid", "rule", lit(f"{purpose} {side} {seed}")), modulus
            )

        bucket_key = concat_ws(
            "#", hash_mod("bucket", lookup_by_rule(bucket_counts)), "block_key"
        )
        sampled_df = block_map(records, rules).where(
            hash_mod("keep", 2**53) < lookup_by_rule(fractions) * 2**53
        )
        entries_df = block_entries(sampled_df.withColumn("block_key", bucket_key), side)
        return entries_df.drop(f"{side}_rule", f"{side}_block_key")

    def join_on_bucket(left: DataFrame, right: DataFrame) -> DataFrame:
        return sample_and_bucket(left, MESSY, sample_fractions[0]).join(
            sample_and_bucket(right, CANONICAL, sample_fractions[1]), "block"
        )

    if max(shares) < 1 and not (fits_broadcast(messy) or fits_broadcast(canonical)):
        # Few records have a join match in their bucket, so the first pass shuffles only the ids.
        pair_ids_df = materialize(join_on_bucket(messy, canonical).select(*PAIR_KEYS))
        messy = prefilter_by_keys(messy, "gid", pair_ids_df.select("messy_id"))
        canonical = prefilter_by_keys(
            canonical, "gid", pair_ids_df.select("canonical_id")
        )
    return join_on_bucket(messy, canonical).drop("block")
