"""Exact deduplication against a persistent index of previously seen texts.

The index is a Parquet table that is bucketed and sorted by digest. New documents are sort-merge
joined against it without shuffling the index, and only unseen digests are appended.
"""

import hashlib
import json
import string
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, sha2, translate, unhex

from parcelweave.llm.columns import text_or_empty
from parcelweave.operators.skew import lookup_join
from parcelweave.sources import files
from parcelweave.sources.scratch import new_scratch_path, materialize


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text after lowercasing only its ASCII letters."""
    return unhex(
        sha2(translate(text, string.ascii_uppercase, string.ascii_lowercase), 256)
    )


class DigestIndex:
    """A digest index under ``root``, created if missing. Supports only one writer at a time.

    ``buckets`` is fixed at creation and defaults to the session's shuffle partition count.
    Choose it for the index's eventual size, at about ten million texts per bucket.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.root = (
            files.qualify(spark, root) if root else new_scratch_path(spark, "digests")
        )
        layout_path = f"{self.root}/layout.json"
        if not files.exists(spark, layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            fs, entries_path = files.hadoop_path(spark, f"{self.root}/entries")
            fs.mkdirs(entries_path)
            files.write_text(spark, layout_path, json.dumps({"buckets": buckets}))
        self.buckets = int(json.loads(files.read_text(spark, layout_path))["buckets"])
        if buckets not in (None, self.buckets):
            raise ValueError(f"{self.root} has {self.buckets} buckets, not {buckets}")
        self.table = f"digests_{hashlib.sha256(self.root.encode()).hexdigest()[:24]}_{self.buckets}"
        location = f"{self.root}/entries".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        """Return each indexed ``digest`` with the ``keep_id`` of its canonical document."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return self._merge(digests, "left_anti")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Add a batch of documents to the index and map each row to its canonical document.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the batch's row count for that text),
        ``kept`` and ``text_sha256``. A text from an earlier batch keeps its canonical document;
        otherwise the largest id is kept. The call is idempotent: rerunning a batch, even after a
        partial failure, returns the same result and adds no duplicate entries.

        Texts are compared in full, with null treated as empty. A row with a null id is kept only if
        no row with an id has the same text. Rows with the same id and text are each counted and get
        the same result. Other columns are ignored.
        """
        key_cols = col("doc_id").cast("long"), text_digest(text_or_empty()).alias(
            "digest"
        )
        digests = materialize(documents.select(*key_cols))
        aggs = F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        # Materialize first, or the optimizer would join every duplicate before aggregating.
        groups = materialize(digests.groupBy("digest").agg(*aggs))
        self.unseen(groups.drop("group_size")).write.insertInto(self.table)
        canonical_ids = materialize(self._merge(groups.drop("keep_id"), "inner"))
        return lookup_join(digests, canonical_ids, ["digest"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def compact_into(self, root: str, buckets: int | None = None) -> Self:
        """Copy the entries to a new index under ``root``, as one sorted file per bucket.

        Each batch adds a file to every bucket, so compact periodically, and increase ``buckets``
        once the index outgrows its bucket count. The source index is unchanged, and an interrupted
        copy can be resumed by calling this again.
        """
        target = type(self)(self.spark, root, buckets or self.buckets)
        target.unseen(self.entries()).write.insertInto(target.table)
        return target

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)
