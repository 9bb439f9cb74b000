"""Load source files into typed tables and quarantine invalid input with rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, when

from parcelweave.functions.points import lng_lat
from parcelweave.functions.projection import BUILDINGS_SRID, coordinate_system
from parcelweave.functions.text import to_latin1
from parcelweave.operators.layers import prepare_address_layer, prepare_building_layer
from parcelweave.operators.validation import require_no_violations
from parcelweave.schemas import ADDRESS_ATTRIBUTES, BUILDING_ATTRIBUTES, TAX_FIELDS
from parcelweave.sources.archives import audit_archives, stage_members
from parcelweave.sources.delimited import Parsed, parse_records, read_records
from parcelweave.sources.deliveries import (
    read_address_delivery,
    read_building_delivery,
    read_layer_fields,
    read_tax_delivery,
)
from parcelweave.sources.shapefile import POLYGON, read_shapefiles
from parcelweave.sources.store import CommitMetadata, TableStore
from parcelweave.sources.tables import read_table

_LINEAGE_COLUMNS = ("gid", "archive_id", "record_no")


def load_dataset(
    archives: DataFrame,
    dataset: str,
    store: TableStore,
    strict: bool = False,
    notes: CommitMetadata | None = None,
    buildings_srid: int = BUILDINGS_SRID,
) -> DataFrame:
    """Load ``taxes``, ``buildings`` or ``addresses`` from archives and write its quarantine tables.

    With ``strict``, a schema violation fails the load after the record is quarantined.
    """
    if dataset == "taxes":
        parsed, unusable_archives = read_tax_delivery(archives)
        store.replace("taxes_unusable_archives", unusable_archives)
        return _store_tax_records(parsed, store, strict, notes)
    if dataset == "buildings":
        crs = coordinate_system(buildings_srid)
        delivery = read_building_delivery(archives)
        layer = prepare_building_layer(delivery.rows, strict, crs)
    elif dataset == "addresses":
        delivery = read_address_delivery(archives)
        layer = prepare_address_layer(delivery.rows, strict)
    else:
        raise ValueError(f"no dataset is called {dataset!r}")
    store.replace(f"{dataset}_unusable_archives", delivery.unusable_archives)
    return store.replace(dataset, layer, notes)


def _store_tax_records(
    parsed: Parsed, store: TableStore, strict: bool, notes: CommitMetadata | None = None
) -> DataFrame:
    """Write the valid and rejected records in one pass, and return the valid ones."""
    schemas = {
        "taxes": parsed.good.drop("path", "record_no").schema,
        "taxes_rejected_records": parsed.rejected.schema,
    }
    target_table = when(parsed.is_good, "taxes").otherwise("taxes_rejected_records")
    commits = store.write_parts(parsed.rows, target_table, schemas)
    rejected = commits["taxes_rejected_records"]()
    if strict:
        require_no_violations(rejected, "a record breaks the declared schema")
    return commits["taxes"](notes)


def load_taxes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the zipped Latin-1 tax rolls as one typed row per valid record, keeping duplicates."""
    archives = read_table(spark, data_dir, "source_archives")
    return load_dataset(archives, "taxes", TableStore(spark, output_dir), strict)


def load_buildings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    buildings_srid: int = BUILDINGS_SRID,
) -> DataFrame:
    """Load the zipped footprint layers, with row ids, geometries, address text and positions."""
    archives = read_table(spark, data_dir, "source_archives")
    store = TableStore(spark, output_dir)
    buildings = load_dataset(
        archives, "buildings", store, strict, buildings_srid=buildings_srid
    )
    return buildings.select(
        *_LINEAGE_COLUMNS,
        *BUILDING_ATTRIBUTES,
        "geom",
        "address",
        "too_long",
        *lng_lat(),
    )


def load_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the zipped address point layers, with row ids, address text and positions."""
    archives = read_table(spark, data_dir, "source_archives")
    addresses = load_dataset(
        archives, "addresses", TableStore(spark, output_dir), strict
    )
    shape_cols = (col("shape")[axis].alias(f"shape_{axis}") for axis in "xy")
    return addresses.select(
        *_LINEAGE_COLUMNS,
        *ADDRESS_ATTRIBUTES,
        *shape_cols,
        "address",
        "too_long",
        *lng_lat(),
    )


def load_tax_file(
    spark: SparkSession, path: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load an unzipped tax roll of any size from a CSV file or a directory of CSV files."""
    parsed = parse_records(read_records(spark, path), TAX_FIELDS)
    return _store_tax_records(parsed, TableStore(spark, output_dir), strict)


def load_footprint_layer(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    srid: int = BUILDINGS_SRID,
) -> DataFrame:
    """Load a directory of unzipped footprint shapefiles of any size, with row ids in file order."""
    store = TableStore(spark, output_dir)
    layers = read_shapefiles(spark, path, POLYGON, coordinate_system(srid).srid)
    store.replace("footprints_malformed_layers", layers.malformed)
    return store.replace("footprints", layers.records)


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source archive as usable, superseded, unreadable or incomplete."""
    return audit_archives(read_table(spark, data_dir, "source_archives")).drop(
        "problem"
    )


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, member: str = "*"
) -> DataFrame:
    """Extract each valid archive to its own flat directory and list the members with checksums.

    ``member`` filters the members by exact name or glob pattern.
    """
    store = TableStore(spark, output_dir)
    archives = read_table(spark, data_dir, "source_archives")
    staged = stage_members(archives, store.new_folder("staging"), member)
    members = staged.rows.drop("row_no").withColumnRenamed("member_bytes", "size_bytes")
    tables = store.replace_all(
        {"members": members, "unreadable_archives": staged.unusable}
    )
    return tables["members"].drop("staged_path")


def layer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source layers' attribute fields to show schema drift between deliveries."""
    layers = read_layer_fields(read_table(spark, data_dir, "source_archives"))
    layer_counts = layers.groupBy("dataset").agg(count("*").alias("delivered"))
    return (
        layers.select("dataset", "archive_id", inline("fields"))
        .groupBy("dataset", "field_name", "field_type")
        .agg(
            count_distinct("archive_id").alias("layers"),
            F.max("width").alias("max_width"),
        )
        .join(layer_counts, "dataset")
        .withColumn("in_all", col("layers") == col("delivered"))
        .drop("delivered")
    )


def tax_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each tax schema violation and write the full rejected records.

    ``taxes_rejected_csv`` holds the raw records, to be fixed and reloaded with ``load_tax_file``.
    """
    store = TableStore(spark, output_dir)
    parsed, _ = read_tax_delivery(read_table(spark, data_dir, "source_archives"))
    rejected = store.replace("taxes_rejected_records", parsed.materialized().rejected)
    raw_records = rejected.select(to_latin1("record").cast("string").alias("record"))
    store.replace("taxes_rejected_csv", raw_records, file_format="text")
    return rejected.select("archive_id", "record_no", inline("violations"))
