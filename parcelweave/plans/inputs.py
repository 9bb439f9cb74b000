"""Input tables of a data directory and the derived DataFrames that many jobs share."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelweave.functions.projection import BUILDINGS_SRID, coordinate_system
from parcelweave.operators.blocking import CANONICAL, MESSY
from parcelweave.operators.labels import resolve_latest_labels, judged_pairs
from parcelweave.operators.layers import (
    to_link_records,
    prepare_address_layer,
    prepare_building_layer,
)
from parcelweave.operators.matching import link
from parcelweave.operators.model import LinkModel
from parcelweave.operators.skew import materialize_if_large, repartition_if_small
from parcelweave.operators.standardize import Vocabulary
from parcelweave.session import run_concurrently
from parcelweave.sources.files import signature
from parcelweave.sources.scratch import materialize
from parcelweave.sources.tables import read_table


class Inputs:
    """Lazy views of one data directory, scoped to a single job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, buildings_srid: int = BUILDINGS_SRID
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.plane = coordinate_system(buildings_srid)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def signatures(self, *names: str) -> dict[str, str]:
        """Return the file signature of each named table, used to detect stale outputs."""
        return {
            name: signature(self.spark, f"{self.data_dir}/{name}.parquet")
            for name in names
        }

    @cached_property
    def footprints(self) -> DataFrame:
        """The raw buildings, repartitioned if small to parallelize expensive per-row work."""
        return repartition_if_small(self.table("buildings"), "gid")

    @cached_property
    def buildings(self) -> DataFrame:
        return prepare_building_layer(self.footprints, plane=self.plane)

    @cached_property
    def addresses(self) -> DataFrame:
        return prepare_address_layer(self.table("addresses"))

    def layer(self, name: str) -> DataFrame:
        """Return a layer ready for linking.

        Tables other than ``buildings`` and ``addresses`` must already be prepared.
        """
        if name in ("buildings", "addresses"):
            return getattr(self, name)
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.table("address_terms"))

    def link_records(self, side: str) -> DataFrame:
        """Return ``gid, address, lng, lat`` for the buildings (messy) or addresses (canonical)."""
        if side == MESSY:
            return to_link_records(self.buildings, side)
        return repartition_if_small(to_link_records(self.addresses, side), "gid")

    def positions(self, side: str) -> DataFrame:
        layer = self.buildings if side == MESSY else self.addresses
        return to_link_records(layer, side).drop("address")

    def standardized(self) -> tuple[DataFrame, DataFrame]:
        """Return the messy and canonical records with address components, for a single pass."""
        messy, canonical = map(self.link_records, (MESSY, CANONICAL))
        return self.vocabulary.standardize(messy), self.vocabulary.standardize(
            canonical
        )

    def records(self, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Materialize ``gid`` and ``columns`` of the ``standardized`` records for reuse."""
        sides = (
            records.select("gid", *sorted(set(columns)))
            for records in self.standardized()
        )
        messy, canonical = run_concurrently(
            self.spark, *(partial(materialize, side) for side in sides)
        )
        return messy, canonical

    def links(self, model: LinkModel) -> DataFrame:
        """Compute and materialize the accepted link for each building."""
        return materialize(link(*self.records(model.columns), model))

    def judged(self, records: Sequence[DataFrame] = ()) -> DataFrame:
        """Return the pairs whose latest label is match or distinct, joined to both records.

        If the full ``records`` are not provided, only labelled records are standardized.
        """
        labels = materialize_if_large(resolve_latest_labels(self.table("pair_labels")))

        def standardize_labelled(side: str) -> DataFrame:
            ids = labels.select(col(f"{side}_id").alias("gid")).distinct()
            return self.vocabulary.standardize(self.link_records(side).join(ids, "gid"))

        return judged_pairs(
            labels, *(records or map(standardize_labelled, (MESSY, CANONICAL)))
        )


def union_sides(messy: DataFrame, canonical: DataFrame) -> DataFrame:
    """Union the messy and canonical records, adding a ``dataset`` column that names the side."""
    tagged_messy = messy.select(lit(MESSY).alias("dataset"), "*")
    return tagged_messy.unionByName(canonical.withColumn("dataset", lit(CANONICAL)))


def comparable(
    layer: DataFrame, role: str, vocabulary: Vocabulary, model: LinkModel
) -> DataFrame:
    """Standardize a prepared layer and materialize the columns that ``model`` compares."""
    records = vocabulary.standardize(
        repartition_if_small(to_link_records(layer, role), "gid")
    )
    return materialize(records.select("gid", *model.columns))
