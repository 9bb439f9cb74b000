"""Incrementally update buildings and links from a change feed, avoiding a full reload."""

from pyspark.sql import DataFrame, SparkSession

from parcelweave.operators.blocking import MESSY
from parcelweave.operators.edits import (
    EDIT_ORDER,
    filter_newer_rows,
    active_buildings,
    with_edit_metadata,
    latest_edits,
)
from parcelweave.operators.layers import prepare_building_layer
from parcelweave.operators.matching import link, link_changes
from parcelweave.operators.model import LinkModel
from parcelweave.operators.skew import materialize_if_large
from parcelweave.plans.inputs import Inputs, comparable
from parcelweave.plans.linking import (
    prepare_link_inputs,
    build_link_metadata,
    resolve_model_for_links,
)
from parcelweave.session import run_concurrently
from parcelweave.sources.scratch import materialize
from parcelweave.sources.store import TableStore
from parcelweave.sources.tables import read_table


def merge_building_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into ``edited_buildings``, keeping the latest edit per building.

    The merge is idempotent, and batches can be applied in any order with the same result.
    """
    store = TableStore(spark, output_dir)
    table_name = "edited_buildings"
    if not store.exists(table_name):
        store.replace(
            table_name, with_edit_metadata(read_table(spark, data_dir, "buildings"))
        )
    edits = latest_edits(read_table(spark, data_dir, "building_edits"))
    changes = materialize(
        filter_newer_rows(edits, store.read(table_name), "gid", EDIT_ORDER)
    )
    return active_buildings(store.upsert(table_name, changes.select("gid"), changes))


def relink_edited_buildings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LinkModel | None = None,
) -> DataFrame:
    """Relink only the edited buildings, upsert into ``matches``, and return the link changes.

    The first run in an output directory links all buildings to initialize ``matches``. The
    ``relinked_edits`` table tracks applied edits so that stale, late-arriving edits are ignored.
    Fails if the stored matches were produced by a different model.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    model, vocabulary = (
        resolve_model_for_links(store, "matches", model),
        inputs.vocabulary,
    )
    edits = latest_edits(inputs.table("building_edits"))
    if store.exists("relinked_edits"):
        edits = filter_newer_rows(
            edits, store.read("relinked_edits"), "gid", EDIT_ORDER
        )
    edits = materialize_if_large(edits)
    edited, canonical = prepare_link_inputs(
        prepare_building_layer(active_buildings(edits)),
        inputs.addresses,
        vocabulary,
        model,
    )

    def get_or_create_links() -> DataFrame:
        if store.exists("matches"):
            return store.read("matches")
        messy = comparable(inputs.buildings, MESSY, vocabulary, model)
        return store.replace(
            "matches", link(messy, canonical, model), build_link_metadata(model)
        )

    old_links, new_links = run_concurrently(
        spark, get_or_create_links, lambda: materialize(link(edited, canonical, model))
    )
    edited_ids = edits.select("gid").toDF("messy_id")
    store.upsert("matches", edited_ids, new_links, build_link_metadata(model))
    store.upsert(
        "relinked_edits", edits.select("gid"), edits.select("gid", *EDIT_ORDER)
    )
    return link_changes(old_links.join(edited_ids, "messy_id", "left_semi"), new_links)
