"""Profile the source tables for completeness, column widths, join keys, skew and misspellings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    trim,
    when,
    xxhash64,
)

from parcelweave.functions.text import normalize_parcel_number
from parcelweave.operators.blocking import CANONICAL, MESSY, block_map
from parcelweave.operators.model import DEFAULT_MODEL, LinkModel
from parcelweave.operators.parcels import normalize_pins
from parcelweave.operators.similarity import find_similar_names
from parcelweave.operators.skew import count_rows_per_key
from parcelweave.operators.validation import (
    require_no_violations,
    find_overlong_rows,
    width_report,
)
from parcelweave.plans.inputs import Inputs
from parcelweave.schemas import (
    BUILDING_ADDRESS_WIDTH,
    CANONICAL_ADDRESS_WIDTH,
    TAX_FIELDS,
)
from parcelweave.sources.scratch import materialize
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import read_table, create_local_df

PERCENTILES = (10, 50, 90, 99)
# Sketch sizes: rank error is at most 1/1000, and distinct count error is typically under 1 percent.
_PERCENTILE_ACCURACY = 1000
_LOG2_DISTINCT_SAMPLE = 14
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "int": "whole",
    "bigint": "whole",
    "double": "real",
}


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, zero and distinct values of every source column."""
    tables = ("addresses", "buildings", "taxes")
    profiles = {
        name: _profile_columns(read_table(spark, data_dir, name).drop("geom"))
        for name in tables
    }
    return _union_with_source("table_name", profiles)


def _union_with_source(
    source_column: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Union tables with the same schema, recording each table's name in ``source_column``."""
    tagged = (
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.union, tagged)


def _profile_columns(rows: DataFrame) -> DataFrame:
    """Profile all columns in one pass by unpivoting them into one value column per type family."""
    value_columns = ("text", "whole", "real")
    stack_args = []
    for index, (name, sql_type) in enumerate(rows.dtypes):
        value = f"bigint({name})" if sql_type == "int" else name
        stack_args += [
            str(index),
            *(
                value if column == _VALUE_COLUMN_BY_TYPE[sql_type] else "NULL"
                for column in value_columns
            ),
        ]
    unpivoted = rows.selectExpr(
        f"stack({len(rows.columns)}, {', '.join(stack_args)})"
    ).toDF("place", *value_columns)
    is_null = col("text").isNull() & col("whole").isNull() & col("real").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    counts = (
        unpivoted.groupBy("place", *value_columns)
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_values"),
            count_rows_where(trim("text") == "").alias("blank_values"),
            count_rows_where((col("whole") == 0) | (col("real") == 0)).alias(
                "zero_values"
            ),
            count_if(~is_null).alias("distinct_values"),
        )
    )
    column_names = create_local_df(
        rows.sparkSession, enumerate(rows.columns), "place int, column_name string"
    )
    return column_names.join(counts, "place", "left").drop("place").fillna(0)


def check_widths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the tax roll's string columns and both address columns against declared widths.

    Invalid rows are quarantined untruncated in ``<table>_overlong``. With ``strict``, they fail
    the job.
    """
    inputs = Inputs(spark, data_dir)
    tax_widths = {field.name: field.width for field in TAX_FIELDS if field.width}
    checks = {
        "taxes": (inputs.table("taxes"), tax_widths),
        "buildings": (inputs.buildings, {"address": BUILDING_ADDRESS_WIDTH}),
        "addresses": (inputs.addresses, {"address": CANONICAL_ADDRESS_WIDTH}),
    }
    quarantine_tables = {
        f"{name}_overlong": find_overlong_rows(*check) for name, check in checks.items()
    }
    for name, violations in (
        TableStore(spark, output_dir).replace_all(quarantine_tables).items()
    ):
        if strict:
            require_no_violations(
                violations, f"text exceeds its declared width, see {name}"
            )
    return _union_with_source(
        "table_name", {name: width_report(*check) for name, check in checks.items()}
    )


def pin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile address and tax PINs to find unmatched keys and join fan-out."""
    tables = (
        normalize_pins(read_table(spark, data_dir, name))
        for name in ("addresses", "taxes")
    )
    address_count = col("address_rows")
    tax_count = col("tax_rows")
    status = (
        when(tax_count == 0, "address_only")
        .when(address_count == 0, "tax_only")
        .when((address_count == 1) & (tax_count == 1), "one_to_one")
        .otherwise("multiplies")
    )
    return (
        count_rows_per_key(*tables, ["pin"])
        .toDF("pin", "address_rows", "tax_rows")
        .withColumn("joined_rows", address_count * tax_count)
        .withColumn("status", status)
        .withColumn("well_formed", col("pin").rlike(r"^[0-9]{14}\z"))
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of parcels, mailing addresses and locations per township.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect estimates.
    """

    def estimate_distinct(column: Column) -> Column:
        # Hash the values first because sketches ignore empty strings.
        sketch = theta_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _LOG2_DISTINCT_SAMPLE
        )
        return theta_sketch_estimate(sketch)

    return (
        read_table(spark, data_dir, "taxes")
        .groupBy("township")
        .agg(
            count("*").alias("tax_rows"),
            estimate_distinct(normalize_parcel_number()).alias("pins"),
            estimate_distinct(col("mailing_address")).alias("mailing_addresses"),
            estimate_distinct(col("property_location")).alias("locations"),
        )
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market value percentiles by township and property class."""
    value = col("current_market_value")
    estimates = percentile_approx(
        value, [pct / 100 for pct in PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "taxes")
        .where(value.isNotNull())
        .groupBy("township", "property_class")
        .agg(count("*").alias("records"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("place", "market_value"))
        .withColumn("pct", lit(list(PERCENTILES))[col("place")])
        .select("township", "property_class", "pct", "records", "market_value")
    )


def frequent_join_keys(
    spark: SparkSession,
    data_dir: str,
    model: LinkModel = DEFAULT_MODEL,
    one_in: int = 500,
) -> DataFrame:
    """Find hot PINs and blocking keys with a frequency of at least ``1 / one_in`` per source."""
    inputs = Inputs(spark, data_dir)
    sources = {
        name: normalize_pins(inputs.table(name)).select("pin")
        for name in ("taxes", "addresses")
    }
    for side, records in zip((MESSY, CANONICAL), inputs.standardized()):
        sources[side] = block_map(records, model.rules).select("block_key")
    keys = _union_with_source("key_source", sources).toDF("key_source", "join_key")
    counts = materialize(
        keys.groupBy(*keys.columns).agg(count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy("key_source").agg(F.sum("estimated_rows").alias("total"))
    is_frequent = col("estimated_rows") * one_in >= col("total")
    return counts.join(broadcast(totals), "key_source").where(is_frequent).drop("total")


def similar_street_names(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.5
) -> DataFrame:
    """Suggest canonical spellings for building street names missing from the address layer."""
    streets = (side.select("street") for side in Inputs(spark, data_dir).standardized())
    street_counts = materialize(count_rows_per_key(*streets, ["street"])).dropna()
    misspelled = street_counts.where("right_rows = 0").select("street")
    canonical = street_counts.where("right_rows > 0").select("street")
    similar = find_similar_names(misspelled, canonical, min_jaccard)
    return similar.toDF("messy_street", "canonical_street", "jaccard")
