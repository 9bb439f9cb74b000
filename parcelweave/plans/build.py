"""Build the properties table from downloaded archives, rebuilding only stale tables.

Each table is committed only once it is complete, along with metadata identifying its inputs.
A restart or refresh therefore only needs to compare that metadata.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, xxhash64

from parcelweave.functions.projection import BUILDINGS_SRID
from parcelweave.operators.model import LinkModel
from parcelweave.operators.parcels import (
    select_addressed_buildings,
    flatten_properties,
    property_rows,
    with_address_details,
)
from parcelweave.operators.standardize import Vocabulary
from parcelweave.plans.linking import (
    prepare_link_inputs,
    resolve_model,
    store_links,
    write_back,
)
from parcelweave.plans.loading import load_dataset
from parcelweave.session import run_concurrently
from parcelweave.sources.archives import read_download_folder
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import read_table

DATASETS = ("addresses", "buildings", "taxes")
PROPERTIES = "properties"
TARGETS = (*DATASETS, PROPERTIES)


def build(
    archives: DataFrame,
    terms: DataFrame,
    store: TableStore,
    model: LinkModel | None = None,
    target: str = PROPERTIES,
    buildings_srid: int = BUILDINGS_SRID,
) -> list[str]:
    """Bring ``target`` and its dependencies up to date, and return the rebuilt target names."""
    if target not in TARGETS:
        raise ValueError(f"the target must be one of {', '.join(TARGETS)}")
    archive_hashes = archives.select(
        "dataset", xxhash64("archive_id", "file_name", "fetched_at")
    )
    term_hashes = terms.select(lit("terms"), xxhash64(*terms.columns))
    fingerprints = _compute_fingerprints(
        archive_hashes.where(col("dataset").isin(*DATASETS)).union(term_hashes)
    )

    def describe_inputs(*names: str) -> dict:
        srid_metadata = {"srid": buildings_srid} if "buildings" in names else {}
        return {name: fingerprints.get(name) for name in names} | srid_metadata

    required = DATASETS if target == PROPERTIES else (target,)
    rebuilt = [name for name in required if store.notes(name) != describe_inputs(name)]
    load = partial(load_dataset, archives, store=store, buildings_srid=buildings_srid)
    run_concurrently(
        store.spark,
        *(partial(load, name, notes=describe_inputs(name)) for name in rebuilt),
    )
    if target != PROPERTIES:
        return rebuilt

    model = resolve_model(store, model)
    link_inputs = describe_inputs("addresses", "buildings", "terms") | {
        "model": model.to_document()
    }
    if not _links_are_current(store, link_inputs):
        layers = store.read("buildings"), store.read("addresses")
        records = prepare_link_inputs(*layers, Vocabulary(terms), model)
        write_back(
            store, with_address_details(store_links(*records, model, store), layers[1])
        )
        store.save_document(
            "links", {"inputs": link_inputs, "version": store.version("buildings")}
        )

    property_inputs = link_inputs | describe_inputs("taxes")
    if store.notes(PROPERTIES) != property_inputs:
        addressed = select_addressed_buildings(store.read("buildings"))
        store.replace(
            PROPERTIES, property_rows(addressed, store.read("taxes")), property_inputs
        )
        rebuilt.append(PROPERTIES)
    return rebuilt


def _compute_fingerprints(hashes: DataFrame) -> dict[str, str]:
    """Collect an order-independent digest of row hashes for each of a small set of named inputs."""
    digest = concat_ws(":", count("*"), F.sum(col("hash").cast("decimal(38, 0)")))
    return dict(hashes.toDF("name", "hash").groupBy("name").agg(digest).collect())


def _links_are_current(store: TableStore, inputs: dict) -> bool:
    """Return whether links for these inputs were written back to the current buildings version."""
    expected = {"inputs": inputs, "version": store.version("buildings")}
    return store.exists("links") and store.load_document("links") == expected


def stored_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the current version of a job's output table for inspection or export."""
    return TableStore(spark, output_dir).read(table)


def build_from_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
    target: str = PROPERTIES,
    downloads: str | None = None,
    buildings_srid: int = BUILDINGS_SRID,
) -> DataFrame:
    """Load, link and join the downloaded datasets, skipping tables that are up to date.

    Reads ZIP files from the ``downloads`` directory if given, otherwise the ``source_archives`` table.
    """
    if downloads:
        archives = read_download_folder(spark, downloads)
    else:
        archives = read_table(spark, data_dir, "source_archives")
    store = TableStore(spark, output_dir)
    terms = read_table(spark, data_dir, "address_terms")
    build(archives, terms, store, model, target, buildings_srid)
    return (
        flatten_properties(store.read(target))
        if target == PROPERTIES
        else store.read(target)
    )
