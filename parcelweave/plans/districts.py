"""Incrementally load new districts into the stored tables, relinking only affected buildings.

New archives are first recorded in ``district_archives`` as a numbered delivery. Each table's metadata
tracks the last delivery it ingested, so a restart skips completed steps.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from parcelweave.functions.text import normalize_parcel_number
from parcelweave.operators.blocking import CANONICAL, MESSY, block_map
from parcelweave.operators.layers import to_link_records
from parcelweave.operators.matching import LINK_COLUMNS, apply_links, link
from parcelweave.operators.model import LinkModel
from parcelweave.operators.parcels import (
    PROPERTY_TAX_COLUMNS,
    select_addressed_buildings,
    property_rows,
    with_address_details,
)
from parcelweave.operators.skew import (
    lookup_join,
    materialize_if_large,
    prefilter_by_keys,
)
from parcelweave.plans.build import DATASETS, PROPERTIES
from parcelweave.plans.inputs import Inputs
from parcelweave.plans.linking import build_link_metadata, resolve_model_for_links
from parcelweave.plans.loading import load_dataset
from parcelweave.session import run_concurrently
from parcelweave.sources.archives import mark_superseded
from parcelweave.sources.scratch import materialize
from parcelweave.sources.store import TableStore

LEDGER, MATCHES = "district_archives", "matches"
_LAYERS = {MESSY: "buildings", CANONICAL: "addresses"}
# Building columns required by the properties table.
_BUILDING_COLUMNS = ("gid", "geom", "geom_srid", "year_built", "stories", "bldg_condi")


def add_districts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
) -> DataFrame:
    """Ingest new archives, update the links, and report the changes for each building.

    The first run bootstraps the output directory from the tables in ``data_dir``. New records get
    gids above the current maximum, and are linked and joined to existing ones as in a full rebuild.
    Reruns are idempotent: without new archives, the last delivery is reported again.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    city_tables = _CityTables(
        inputs, store, resolve_model_for_links(store, MATCHES, model)
    )
    delivery = store.notes(LEDGER).get("delivery", 0)
    city_tables.take_in(delivery)
    new_archives = inputs.table("source_archives").select("archive_id")
    if delivery:
        new_archives = new_archives.join(store.read(LEDGER), "archive_id", "left_anti")
    if not delivery or not new_archives.isEmpty():
        delivery += 1
        previous_versions = {
            name: store.version(name) for name in (MATCHES, PROPERTIES)
        }
        entries = new_archives.withColumn("delivery", lit(delivery))
        store.append(
            LEDGER, entries, {"delivery": delivery, "before": previous_versions}
        )
        city_tables.take_in(delivery)
    return _diff_buildings(store, store.notes(LEDGER)["before"])


class _CityTables:
    """Incrementally loaded tables, with rows tagged by ``delivery`` (0 is the initial load)."""

    def __init__(self, inputs: Inputs, store: TableStore, model: LinkModel):
        self.inputs = inputs
        self.store = store
        self.model = model

    def take_in(self, delivery: int) -> None:
        if self._has(PROPERTIES, delivery):
            return
        store = self.store
        metadata = {"delivery": delivery} | build_link_metadata(self.model)
        pending = [name for name in DATASETS if not self._has(name, delivery)]
        archives = self._archives_of(delivery) if delivery and pending else None
        load_tasks = (
            partial(self._add_dataset, name, delivery, archives) for name in pending
        )
        run_concurrently(store.spark, *load_tasks)
        standardize_tasks = (
            partial(self._add_records, side, delivery) for side in _LAYERS
        )
        messy, canonical = run_concurrently(store.spark, *standardize_tasks)
        affected = self._affected(messy, canonical, delivery) if delivery else messy
        ids = affected.select(col("gid").alias("messy_id"))
        if not self._has(MATCHES, delivery):
            targets = self._sharing_keys(affected, canonical) if delivery else canonical
            store.upsert(MATCHES, ids, link(affected, targets, self.model), metadata)

        if delivery:
            rows = self._new_rows(ids, delivery)
        else:
            linked = _materialize_linked_buildings(
                store.read(MATCHES), store.read("buildings"), store.read("addresses")
            )
            rows = _join_tax_records(linked, store.read("taxes"))
        store.upsert(PROPERTIES, ids.toDF("building_gid"), rows, metadata)

    def _has(self, table: str, delivery: int) -> bool:
        if self.store.exists(table) and "delivery" not in self.store.notes(table):
            raise ValueError(f"{table} in {self.store.root} belongs to another job")
        return self.store.notes(table).get("delivery", -1) >= delivery

    def _append(self, table: str, rows: DataFrame, delivery: int) -> None:
        tagged = rows.withColumn("delivery", lit(delivery))
        self.store.append(table, tagged, {"delivery": delivery})

    def _archives_of(self, delivery: int) -> DataFrame:
        archives = mark_superseded(self.inputs.table("source_archives"))
        return archives.join(
            _filter_by_delivery(self.store.read(LEDGER), delivery), "archive_id", "semi"
        )

    def _add_dataset(
        self, name: str, delivery: int, archives: DataFrame | None
    ) -> None:
        if not delivery:
            initial_rows = (
                self.inputs.table(name) if name == "taxes" else self.inputs.layer(name)
            )
            return self._append(name, initial_rows, delivery)
        store = self.store
        existing = self.store.read(name).drop("delivery")
        staging_store = TableStore(store.spark, f"{store.root}/deliveries/{delivery}")
        rows = load_dataset(archives, name, staging_store).select(*existing.columns)
        if "gid" in existing.columns:
            rows = rows.withColumn(
                "gid", col("gid") + (existing.agg(F.max("gid")).first()[0] or 0)
            )
        self._append(name, rows, delivery)

    def _add_records(self, side: str, delivery: int) -> DataFrame:
        """Standardize and append this delivery's records once, then return the full table."""
        table = f"{side}_records"
        if not self._has(table, delivery):
            added = to_link_records(
                _filter_by_delivery(self.store.read(_LAYERS[side]), delivery), side
            )
            records = self.inputs.vocabulary.standardize(added).select(
                "gid", *self.model.columns
            )
            self._append(table, records, delivery)
        return self.store.read(table)

    def _affected(
        self, messy: DataFrame, canonical: DataFrame, delivery: int
    ) -> DataFrame:
        """Return new buildings, plus existing ones that share a block key with a new address."""
        rules = self.model.rules
        keys = (
            block_map(_filter_by_delivery(canonical, delivery), rules)
            .select("block_key")
            .distinct()
        )
        keys = materialize(keys)
        existing = messy.where(col("delivery") < delivery)
        keyed = prefilter_by_keys(block_map(existing, rules), "block_key", keys).select(
            "block_key", "gid"
        )
        key_matches = lookup_join(materialize_if_large(keyed), keys, ["block_key"])
        ids = materialize_if_large(key_matches.select("gid"))
        affected = prefilter_by_keys(existing, "gid", ids).join(ids, "gid", "left_semi")
        return materialize(affected.unionByName(_filter_by_delivery(messy, delivery)))

    def _sharing_keys(self, messy: DataFrame, canonical: DataFrame) -> DataFrame:
        """Prefilter the ``canonical`` block map by ``messy`` keys; false positives may remain."""
        keys = block_map(messy, self.model.rules).select("block_key")
        keyed = block_map(canonical, self.model.rules)
        return materialize_if_large(prefilter_by_keys(keyed, "block_key", keys))

    def _assessed_by(self, links: DataFrame, taxes: DataFrame) -> DataFrame:
        """Prefilter ``links`` to addresses with a row in ``taxes``; false positives may remain."""
        addresses = self.store.read("addresses")
        pins = taxes.select(normalize_parcel_number())
        assessed = prefilter_by_keys(addresses, normalize_parcel_number(), pins)
        return prefilter_by_keys(links, "canonical_id", assessed.select("gid"))

    def _new_rows(self, ids: DataFrame, delivery: int) -> DataFrame:
        """Build all property rows for relinked ``ids``, plus rows from new taxes for other buildings.

        Addresses and footprints for both groups are joined in one pass over the stored tables.
        """
        store = self.store
        previous_version = self.store.notes(LEDGER)["before"][MATCHES]
        taxes = store.read("taxes")
        new_taxes = _filter_by_delivery(taxes, delivery)
        _, new_links = store.changes_since(MATCHES, previous_version, "messy_id")
        assessed = self._assessed_by(store.read(MATCHES, previous_version), new_taxes)
        relinked = new_links.join(ids, "messy_id", "semi").withColumn(
            "relinked", lit(True)
        )
        reassessed = assessed.join(ids, "messy_id", "anti").withColumn(
            "relinked", lit(False)
        )
        links = materialize_if_large(relinked.union(reassessed))
        linked = _materialize_linked_buildings(
            links,
            prefilter_by_keys(store.read("buildings"), "gid", links.select("messy_id")),
            prefilter_by_keys(
                store.read("addresses"), "gid", links.select("canonical_id")
            ),
        )
        rebuilt = _lookup_property_rows(linked.where("relinked"), taxes)
        return rebuilt.union(
            _lookup_property_rows(linked.where("NOT relinked"), new_taxes)
        )


def _materialize_linked_buildings(
    links: DataFrame, buildings: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Join buildings to linked addresses; materialize if large, as the tax join reads them twice."""
    linked = apply_links(
        buildings.select(*_BUILDING_COLUMNS), with_address_details(links, addresses)
    )
    return materialize_if_large(linked.where("address_gid IS NOT NULL"))


def _lookup_property_rows(linked: DataFrame, taxes: DataFrame) -> DataFrame:
    """Build property rows for a subset of buildings with one prefiltered scan of ``taxes``."""
    taxes = prefilter_by_keys(
        taxes, normalize_parcel_number(), linked.select("place.pin")
    )
    return _join_tax_records(
        linked, materialize_if_large(taxes.select(*PROPERTY_TAX_COLUMNS.values()))
    )


def _join_tax_records(linked: DataFrame, taxes: DataFrame) -> DataFrame:
    return property_rows(select_addressed_buildings(linked), taxes, with_link=True)


def _filter_by_delivery(rows: DataFrame, delivery: int) -> DataFrame:
    return rows.where(col("delivery") == delivery)


def _diff_buildings(store: TableStore, before: dict[str, int]) -> DataFrame:
    """Report each building's old and new state from the ``before`` versions and later changes."""

    def count_rows(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("building_gid").count().toDF("gid", name)

    def flag_keys(keys: DataFrame, name: str) -> DataFrame:
        return keys.toDF("gid").distinct().withColumn(name, lit(True))

    relinked_ids, new_links = store.changes_since(MATCHES, before[MATCHES], "messy_id")
    rebuilt_ids, new_rows = store.changes_since(
        PROPERTIES, before[PROPERTIES], "building_gid"
    )
    buildings = store.read("buildings").select(
        "gid", (col("delivery") > 0).alias("added")
    )
    old_links = store.read(MATCHES, before[MATCHES]).select(*LINK_COLUMNS)
    old_rows = store.read(PROPERTIES, before[PROPERTIES])
    return (
        apply_links(buildings, new_links)
        .join(old_links.toDF("gid", "old_address_gid", "old_confidence"), "gid", "left")
        .join(flag_keys(relinked_ids, "relinked"), "gid", "left")
        .join(count_rows(old_rows, "old_property_rows"), "gid", "left")
        .join(count_rows(new_rows, "new_property_rows"), "gid", "left")
        .join(flag_keys(rebuilt_ids, "rebuilt"), "gid", "left")
        .fillna({"old_property_rows": 0, "new_property_rows": 0})
        .selectExpr(
            "gid",
            "added",
            "old_address_gid",
            "coalesce(address_gid, if(relinked, NULL, old_address_gid)) AS address_gid",
            "coalesce(match_confidence, if(relinked, NULL, old_confidence)) AS match_confidence",
            "old_property_rows",
            "new_property_rows + if(rebuilt, 0, old_property_rows) AS property_rows",
        )
    )
