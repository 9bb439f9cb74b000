"""Exact similarity join of names using trigram Jaccard similarity.

Two similar names must share two of their rarest trigrams (Wang, Li and Feng, "Can We Beat the
Prefix Filtering?", SIGMOD 2012). Joining on these trigram pairs finds all similar names and skips
those that only share a common suffix. Each candidate pair is then verified on all its trigrams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelweave.functions import with_pushdown_barrier
from parcelweave.functions.text import trigrams
from parcelweave.operators.skew import (
    salted_join,
    count_rows_per_key,
    lookup_join,
    repartition_if_small,
)
from parcelweave.sources.scratch import materialize

# Names with more trigrams than this would yield too many trigram pairs, so join on single trigrams.
_LONG_NAME = 48


def find_similar_names(
    left: DataFrame, right: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return ``left_name, right_name, jaccard`` for pairs scoring at least ``min_jaccard``.

    Each input must be a single column of distinct names.
    """
    names = left.toDF("name").withColumn("side", lit("left"))
    names = repartition_if_small(
        names.union(right.withColumn("side", lit("right"))), "name"
    )
    grams_df = names.withColumn("gram", explode(trigrams(col("name"))))
    sorted_grams_df = materialize(
        lookup_join(grams_df, materialize(grams_df.groupBy("gram").count()), ["gram"])
        .groupBy("side", "name")
        .agg(sort_array(collect_list(struct("count", "gram")))["gram"].alias("grams"))
    )

    def explode_signatures(side: str) -> DataFrame:
        return repartition_if_small(
            sorted_grams_df.where(col("side") == side), "name"
        ).select(
            col("name").alias(f"{side}_name"),
            F.size("grams").alias(f"{side}_size"),
            explode(_signatures(col("grams"), min_jaccard)).alias("signature"),
        )

    # Spark underestimates the size of exploded rows, so force a sort-merge join over a broadcast.
    sides = (explode_signatures("left"), explode_signatures("right"))
    join_keys = ["signature"]
    candidates_df = salted_join(
        sides[0],
        sides[1].hint("merge"),
        join_keys,
        "inner",
        count_rows_per_key(*sides, join_keys),
    )
    names, sizes = ("left_name", "right_name"), (col("left_size"), col("right_size"))
    intersection_size = F.size(
        array_intersect(*(trigrams(col(name)) for name in names))
    )
    return (
        candidates_df.where(least(*sizes) / greatest(*sizes) >= min_jaccard)
        .select(*names, (sizes[0] + sizes[1]).alias("both"))
        .distinct()
        .withColumn("shared", with_pushdown_barrier(intersection_size))
        .select(
            *names, (col("shared") / (col("both") - col("shared"))).alias("jaccard")
        )
        .where(col("jaccard") >= min_jaccard)
    )


def _signatures(grams_by_rarity: Column, min_jaccard: float) -> Column:
    size = F.size(grams_by_rarity)
    max_mismatches = size - ceil(size * min_jaccard - 1e-9).cast("int")
    prefix = F.slice(grams_by_rarity, 1, max_mismatches + 2)

    def hash_pairs_ending_at(gram: Column, index: Column) -> Column:
        return transform(
            F.slice(prefix, 1, index), lambda rarer_gram: xxhash64(rarer_gram, gram)
        )

    pair_signatures = when(
        size <= _LONG_NAME, flatten(transform(prefix, hash_pairs_ending_at))
    )
    # Use single trigrams for names short enough to match on just one, or that may match a long name.
    single_signatures = when(
        (size * min_jaccard <= 1) | (size >= _LONG_NAME * min_jaccard),
        transform(F.slice(prefix, 1, max_mismatches + 1), lambda gram: xxhash64(gram)),
    )
    return flatten(array_compact(array(pair_signatures, single_signatures)))
