"""Record linkage jobs that use an existing model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from parcelweave.functions.points import mean_position
from parcelweave.functions.projection import BUILDINGS_SRID
from parcelweave.operators.blocking import CANONICAL, MESSY, block_map, block_sizes
from parcelweave.operators.duplicates import duplicate_clusters
from parcelweave.operators.layers import to_text_link_records
from parcelweave.operators.matching import apply_links, link, link_without_keys
from parcelweave.operators.model import DEFAULT_MODEL, LINK_THRESHOLD, LinkModel
from parcelweave.operators.skew import lookup_join, materialize_if_large
from parcelweave.operators.standardize import Vocabulary
from parcelweave.plans.inputs import Inputs, union_sides, comparable
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize
from parcelweave.sources.store import CommitMetadata, TableStore


def resolve_model(store: TableStore, model: LinkModel | None = None) -> LinkModel:
    """Persist and return the active model: the given one, else the saved one, else the default."""
    saved_doc = store.load_document("model") if store.exists("model") else None
    resolved_doc = (
        model.to_document() if model else saved_doc or DEFAULT_MODEL.to_document()
    )
    if resolved_doc != saved_doc:
        store.save_document("model", resolved_doc)
    return LinkModel.from_document(store.load_document("model"))


class ModelMismatchError(ValueError):
    """Raised when updating stored links that were produced by a different model or threshold."""


def build_link_metadata(
    model: LinkModel, threshold: float = LINK_THRESHOLD
) -> CommitMetadata:
    """Build the commit metadata recording the model and threshold used for a links table."""
    return {"model": model.to_document(), "threshold": threshold}


def resolve_model_for_links(
    store: TableStore, table: str, model: LinkModel | None = None
) -> LinkModel:
    """Like ``resolve_model``, but require that the model produced any links in ``table``."""
    model = model or resolve_model(store)
    if store.exists(table) and store.notes(table) != store.notes(
        table
    ) | build_link_metadata(model):
        raise ModelMismatchError(
            f"{table} in {store.root} was linked with another model or threshold; "
            "link everything anew, or use another output folder"
        )
    return resolve_model(store, model)


def prepare_link_inputs(
    messy: DataFrame, canonical: DataFrame, vocabulary: Vocabulary, model: LinkModel
) -> list[DataFrame]:
    """Standardize both prepared layers and materialize the columns that ``model`` compares."""
    return run_concurrently(
        messy.sparkSession,
        lambda: comparable(messy, MESSY, vocabulary, model),
        lambda: comparable(canonical, CANONICAL, vocabulary, model),
    )


def store_block_maps(
    messy: DataFrame,
    canonical: DataFrame,
    model: LinkModel,
    store: TableStore,
    prefix: str = "",
) -> None:
    block_maps = {
        f"{prefix}{side}_block_map": block_map(records, model.rules).select(
            "block_key", "gid"
        )
        for side, records in ((MESSY, messy), (CANONICAL, canonical))
    }
    store.replace_all(block_maps)


def store_links(
    messy: DataFrame,
    canonical: DataFrame,
    model: LinkModel,
    store: TableStore,
    threshold: float = LINK_THRESHOLD,
) -> DataFrame:
    """Write each side's block map and the ``matches`` table, and return the matches."""
    metadata = build_link_metadata(model, threshold)
    matches, _ = run_concurrently(
        store.spark,
        lambda: store.replace(
            "matches", link(messy, canonical, model, threshold), metadata
        ),
        lambda: store_block_maps(messy, canonical, model, store),
    )
    return matches


def write_back(
    store: TableStore, links: DataFrame, table: str = "buildings"
) -> DataFrame:
    """Update a stored table with ``links``, preserving its other columns and commit metadata."""
    return store.replace(
        table, apply_links(store.read(table), links), store.notes(table)
    )


def link_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
    messy: str = "buildings",
    canonical: str = "addresses",
    threshold: float = LINK_THRESHOLD,
    buildings_srid: int = BUILDINGS_SRID,
) -> DataFrame:
    """Link each ``messy`` record to its best ``canonical`` match that passes ``threshold``.

    Writes the model, both block maps, and the links as both the ``matches`` table and CSV.
    """
    inputs = Inputs(spark, data_dir, buildings_srid)
    store = TableStore(spark, output_dir)
    model = resolve_model(store, model)
    records = prepare_link_inputs(
        inputs.layer(messy), inputs.layer(canonical), inputs.vocabulary, model
    )
    matches = store_links(*records, model, store, threshold)
    store.replace("matches_csv", matches, file_format="csv")
    return matches


def write_back_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
) -> DataFrame:
    """Write the prepared buildings, then update them with their linked address and confidence."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    buildings, model = inputs.buildings, resolve_model(store, model)
    _, links = run_concurrently(
        spark,
        lambda: store.replace("buildings", buildings),
        lambda: link(*inputs.records(model.columns), model),
    )
    return write_back(store, links).select(
        "gid",
        "address",
        "year_built",
        "stories",
        "bldg_condi",
        "address_gid",
        "match_confidence",
    )


def link_with_block_cap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel = DEFAULT_MODEL,
    max_addresses: int = 50,
) -> DataFrame:
    """Link at a bounded cost per building, dropping blocks with over ``max_addresses`` addresses.

    Their keys are written to ``dropped_keys``, and ``lost_key`` flags the links they may affect.
    """
    store = TableStore(spark, output_dir)
    messy, canonical = Inputs(spark, data_dir).records(model.columns)
    oversized = block_sizes(messy, canonical, model.rules).where(
        col("addresses") > max_addresses
    )
    dropped_keys = store.replace("dropped_keys", oversized)
    return store.replace(
        "matches", link_without_keys(messy, canonical, model, dropped_keys)
    )


def geocode_mailing_addresses(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Find the canonical address and position of each distinct mailing address on the tax roll."""
    inputs = Inputs(spark, data_dir)
    taxes_with_address = inputs.table("taxes").where(col("mailing_address").isNotNull())
    mailing_addresses = materialize_if_large(
        taxes_with_address.groupBy("mailing_address").agg(count("*").alias("tax_rows"))
    )
    messy, canonical = prepare_link_inputs(
        to_text_link_records(mailing_addresses, "mailing_address"),
        inputs.addresses,
        inputs.vocabulary,
        model,
    )
    links = materialize(
        link(messy, canonical, model).withColumnRenamed("messy_id", "mailing_address")
    )
    positions = inputs.positions(CANONICAL).withColumnRenamed("gid", "canonical_id")
    geocoded = lookup_join(links, positions, ["canonical_id"])
    return mailing_addresses.join(geocoded, "mailing_address", "left")


def duplicate_address_clusters(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Cluster duplicate address points by linking the canonical table to itself."""
    inputs = Inputs(spark, data_dir)
    addresses = comparable(inputs.addresses, CANONICAL, inputs.vocabulary, model)
    return duplicate_clusters(addresses, model)


def fill_missing_positions(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Impute each missing position as the mean position of the linked records."""
    inputs = Inputs(spark, data_dir)
    records = dict(
        zip((MESSY, CANONICAL), inputs.records(sorted({"lng", "lat", *model.columns})))
    )
    links = materialize(link(*records.values(), model))

    def impute_positions(side: str, donor_side: str) -> DataFrame:
        donors = records[donor_side].select(
            col("gid").alias(f"{donor_side}_id"), "lng", "lat"
        )
        missing_position_ids = records[side].where(col("lng").isNull()).select("gid")
        mean_positions = (
            lookup_join(links, donors, [f"{donor_side}_id"])
            .groupBy(col(f"{side}_id").alias("gid"))
            .agg(count("lng").alias("donors"), *mean_position())
        )
        return missing_position_ids.join(mean_positions, "gid", "left").fillna(
            {"donors": 0}
        )

    return union_sides(
        impute_positions(MESSY, CANONICAL), impute_positions(CANONICAL, MESSY)
    )


def buildings_per_address(
    spark: SparkSession, data_dir: str, model: LinkModel = DEFAULT_MODEL
) -> DataFrame:
    """Count and locate the buildings linked to each address, to show empty and crowded lots."""
    inputs = Inputs(spark, data_dir)
    messy, canonical = inputs.records(sorted({"lng", "lat", *model.columns}))
    counts = (
        apply_links(messy, link(messy, canonical, model))
        .groupBy(col("address_gid").alias("gid"))
        .agg(count("*").alias("buildings"), *mean_position())
    )
    addresses = inputs.addresses.select("gid", "address")
    return addresses.join(counts, "gid", "left").fillna({"buildings": 0})
