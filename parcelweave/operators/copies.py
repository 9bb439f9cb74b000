"""Deduplicate records to one representative per group, then expand results to all members."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from parcelweave.operators.skew import balanced_join, lookup_join, materialize_if_large
from parcelweave.sources.scratch import materialize


class DuplicateGroups:
    """Records grouped by ``columns`` using null-safe equality.

    ``representatives`` has one row per group, with the grouping columns, the minimum ``gid`` and
    the group size as ``copies``.
    """

    def __init__(self, records: DataFrame, columns: Sequence[str]):
        self._records = records
        self._content = struct(*columns).alias("_content")
        self.representatives = materialize(
            records.groupBy(*columns).agg(
                F.min("gid").alias("gid"), count("*").alias("copies")
            )
        )

    @cached_property
    def members(self) -> DataFrame:
        """Mapping from each record's ``gid`` to the gid of its ``representative``."""
        duplicate_groups = self.representatives.where(col("copies") > 1)
        joined_df = lookup_join(
            self._records.select("gid", self._content),
            materialize_if_large(
                duplicate_groups.select(self._content, col("gid").alias("_lowest"))
            ),
            ["_content"],
            "left",
        )
        return materialize_if_large(
            joined_df.selectExpr("gid", "coalesce(_lowest, gid) representative")
        )

    def unfold(self, results: DataFrame, id_column: str) -> DataFrame:
        """Expand materialized ``results``, keyed by representative id, to every group member."""
        members = self.members.withColumnRenamed("gid", id_column)
        group_results = results.withColumnRenamed(id_column, "representative")
        return balanced_join(members, group_results, ["representative"]).select(
            *results.columns
        )
