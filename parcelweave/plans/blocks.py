"""Jobs for inspecting the blocking step: block keys, blocks and candidate pairs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    call_function,
    col,
    collect_list,
    count,
    least,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    substring_index,
)

from parcelweave.functions import with_pushdown_barrier
from parcelweave.functions.points import mean_position
from parcelweave.operators.blocking import (
    CANONICAL,
    MESSY,
    block_map,
    block_sizes,
    pair_candidates,
    rule_columns,
    rule_keys,
)
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.plans.inputs import Inputs, union_sides
from parcelweave.session import run_concurrently
from parcelweave.sources.store import TableStore


def block_maps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel = DEFAULT_MODEL,
) -> DataFrame:
    """Write each side's block-key-to-record map as a table and as CSV for bulk loading."""
    store = TableStore(spark, output_dir)

    def write_block_map(side: str, records: DataFrame) -> DataFrame:
        keys = block_map(records, model.rules).select("block_key", "gid")
        exported = store.replace(f"{side}_block_map_csv", keys, file_format="csv")
        return store.replace(f"{side}_block_map", exported).select("gid", "block_key")

    sides = zip((MESSY, CANONICAL), Inputs(spark, data_dir).standardized())
    return union_sides(
        *run_concurrently(spark, *(partial(write_block_map, *side) for side in sides))
    )


def building_block_keys(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """List each building's block keys with its address and coordinates."""
    messy, _ = Inputs(spark, data_dir).standardized()
    keys = with_pushdown_barrier(
        sort_array(array_compact(rule_keys(model.rules)))
    ).alias("block_keys")
    keyed = messy.select(
        col("gid").alias("blocked_record_id"), keys, "address", "lng", "lat"
    )
    return keyed.where(F.size("block_keys") > 0)


def block_representatives(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Summarize each block by its record count, maximum address string and centroid."""
    return (
        block_map(union_sides(*Inputs(spark, data_dir).standardized()), model.rules)
        .groupBy("dataset", "block_key")
        .agg(
            count("*").alias("records"),
            F.max("address").alias("address"),
            *mean_position(),
        )
    )


def block_size_profile(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Profile the distribution of comparisons by block size, without generating pairs."""
    size, key = col("size"), col("block_key")
    power_of_two = call_function(
        "shiftleft", lit(1).cast("long"), length(F.bin(size)) - 1
    )
    return (
        block_sizes(*Inputs(spark, data_dir).standardized(), model.rules)
        .withColumn("size", col("buildings") * col("addresses"))
        .groupBy(
            substring_index(key, ":", 1).cast("int").alias("rule_no"),
            least(size, power_of_two).alias("size_class"),
        )
        .agg(
            count("*").alias("blocks"),
            F.sum("buildings").alias("buildings"),
            F.sum("addresses").alias("addresses"),
            F.sum(size).alias("pairs"),
            min_by(key, struct(-size, key)).alias("largest_key"),
        )
    )


def candidate_pairs(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Return all building-address pairs that share a block key, with the shared key count."""
    records = Inputs(spark, data_dir).records(rule_columns(model.rules))
    return pair_candidates(*records, model.rules).select(
        "messy_id", "canonical_id", "shared_keys"
    )


def candidate_lists(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Return one row per building with candidates, listing them in ascending gid order."""
    records = Inputs(spark, data_dir).records(["address", *rule_columns(model.rules)])
    sorted_candidates = sort_array(
        collect_list(struct("canonical_id", "canonical_address"))
    )
    return (
        pair_candidates(*records, model.rules)
        .groupBy("messy_id", col("messy_address").alias("address"))
        .agg(sorted_candidates.alias("listed"))
        .select(
            "messy_id",
            "address",
            col("listed.canonical_id").alias("canonical_ids"),
            col("listed.canonical_address").alias("canonical_addresses"),
            F.size("listed").alias("candidates"),
        )
    )
