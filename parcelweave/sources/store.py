"""The output folder of a job: named tables and documents that change all at once.

Every write puts its files in a new folder and then adds a numbered JSON manifest that names the
table's folders. Readers follow the newest manifest, so a stopped write is never seen and a rerun
replaces rather than doubles. Nothing is overwritten or removed. A table has one writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from parcelweave.session import run_concurrently
from parcelweave.sources import files
from parcelweave.sources.scratch import new_scratch_path

# Headerless CSV that escapes quotes by doubling them and preserves surrounding whitespace.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMAT_OPTIONS = {"parquet": {}, "json": {}, "text": {}, "csv": _CSV_DIALECT}

MAX_PENDING_CHANGES = 200
_VERSION = "_version"

CommitMetadata = Mapping[str, Any]

log = logging.getLogger(__name__)


def _build_manifest(
    schema: StructType, folders: list[str], file_format: str = "parquet"
) -> dict:
    return {
        "format": file_format,
        "schema": schema.jsonValue(),
        "rows": folders,
        "replaced_keys": [],
    }


class TableStore:
    """Versioned tables stored under ``root``, which defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            files.qualify(spark, root) if root else new_scratch_path(spark, "output")
        )

    def version(self, name: str) -> int:
        """Return the latest version, using exponential search to avoid listing a long history."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._document_path(name, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self._document_path(name, 1))

    def save_document(self, name: str, document: CommitMetadata) -> None:
        """Save ``document`` as the next version of ``name``."""
        path = self._document_path(name, self.version(name) + 1)
        files.write_text(self.spark, path, json.dumps(document, indent=1))
        log.info("stored %s", path)

    def load_document(self, name: str, version: int | None = None) -> dict[str, Any]:
        version = version or self.version(name)
        if not version:
            raise FileNotFoundError(f"{self.root} holds no complete {name}")
        return json.loads(
            files.read_text(self.spark, self._document_path(name, version))
        )

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for files that belong to ``name``."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata of the table's latest commit, such as its input lineage."""
        return self.load_document(name)["notes"] if self.exists(name) else {}

    def folders(self, name: str) -> list[str]:
        """Return the folders in the current manifest. Any others belong to earlier versions."""
        manifest = self.load_document(name)
        return [
            f"{self.root}/{folder}"
            for folder in manifest["rows"] + manifest["replaced_keys"]
        ]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read an immutable snapshot of the table at ``version``, or at the latest by default."""
        return self._rows(self.load_document(name, version))

    def changes_since(
        self, name: str, version: int, key: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the keys and rows to ``upsert`` to bring the table at ``version`` up to date.

        If a single upsert followed, only its files are read. Otherwise all rows count as changed.
        """
        manifest = self.load_document(name)
        key_folders = manifest["replaced_keys"]
        was_upserted = len(key_folders) > len(
            self.load_document(name, version)["replaced_keys"]
        )
        if not was_upserted or self.version(name) != version + 1:
            return self.read(name, version).select(key), self._rows(manifest)
        schema = StructType.fromJson(manifest["schema"])
        keys_df = self._rows(
            _build_manifest(StructType([schema[key]]), key_folders[-1:])
        )
        return keys_df, self._rows(_build_manifest(schema, manifest["rows"][-1:]))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        file_format: str = "parquet",
        varied: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the new snapshot.

        Parquet dictionary encoding is disabled for the high-cardinality columns in ``varied``.
        """
        folder = self._write(name, rows, file_format, varied)
        return self._commit(
            name, _build_manifest(rows.schema, [folder], file_format), notes
        )

    def write_parts(
        self, rows: DataFrame, table_col: Column, schemas: Mapping[str, StructType]
    ) -> dict[str, Callable[[CommitMetadata | None], DataFrame]]:
        """Write ``rows`` in one pass, partitioned by the target table name in ``table_col``.

        Returns a commit function per table that replaces the table's contents with its partition.
        """
        folder = f"{next(iter(schemas))}/{uuid.uuid4().hex}"
        writer = rows.withColumn("table", table_col).write.partitionBy("table")
        writer.parquet(f"{self.root}/{folder}")

        def commit(name: str, notes: CommitMetadata | None = None) -> DataFrame:
            partition = f"{folder}/table={name}"
            folders = (
                [partition]
                if files.exists(self.spark, f"{self.root}/{partition}")
                else []
            )
            return self._commit(name, _build_manifest(schemas[name], folders), notes)

        return {name: partial(commit, name) for name in schemas}

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        writes = (partial(self.replace, name, rows) for name, rows in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append(
        self, name: str, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Add ``rows``. Each ``MAX_PENDING_CHANGES`` additions are merged into one folder."""
        if not self.exists(name):
            return self.replace(name, rows, notes)
        manifest = self.load_document(name)
        manifest["rows"].append(self._write(name, self._stamped(name, rows)))
        num_compacted = manifest.get("merged", 1)
        if len(pending := manifest["rows"][num_compacted:]) >= MAX_PENDING_CHANGES:
            versioned_schema = StructType.fromJson(manifest["schema"]).add(
                _VERSION, "long"
            )
            compacted_df = self._rows(_build_manifest(versioned_schema, pending)).hint(
                "rebalance"
            )
            manifest["rows"][num_compacted:] = [self._write(name, compacted_df)]
            manifest["merged"] = num_compacted + 1
        return self._commit(name, manifest, notes)

    def upsert(
        self,
        name: str,
        keys: DataFrame,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Replace the stored rows that match ``keys`` with ``rows``.

        Keys with no new rows are deleted. Only the delta is written; the table is fully rewritten
        once ``MAX_PENDING_CHANGES`` upserts have accumulated.
        """
        if not self.exists(name):
            return self.replace(name, rows, notes)
        manifest = self.load_document(name) | {"key": keys.columns}
        manifest["rows"].append(self._write(name, self._stamped(name, rows)))
        manifest["replaced_keys"].append(self._write(name, self._stamped(name, keys)))
        if len(manifest["replaced_keys"]) >= MAX_PENDING_CHANGES:
            return self.replace(name, self._rows(manifest), notes)
        return self._commit(name, manifest, notes)

    def compact(self, name: str) -> DataFrame:
        """Compact a Parquet table fragmented by many small writes into a single folder."""
        return self.replace(name, self.read(name), self.notes(name))

    def _document_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/_versions/{version:08d}.json"

    def _stamped(self, name: str, rows: DataFrame) -> DataFrame:
        if self.load_document(name)["format"] != "parquet":
            raise ValueError(
                f"{name} is no Parquet table and can only be replaced as a whole"
            )
        return rows.withColumn(_VERSION, lit(self.version(name) + 1).cast("long"))

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        varied: Sequence[str] = (),
    ) -> str:
        folder = self.new_folder(name)
        encoding_options = {
            f"parquet.enable.dictionary#{column}": False for column in varied
        }
        rows.write.save(
            folder, file_format, **FORMAT_OPTIONS[file_format], **encoding_options
        )
        return folder.removeprefix(f"{self.root}/")

    def _commit(
        self, name: str, manifest: dict, notes: CommitMetadata | None
    ) -> DataFrame:
        self.save_document(name, manifest | {"notes": dict(notes or {})})
        return self._rows(manifest)

    def _rows(self, manifest: CommitMetadata) -> DataFrame:
        def scan(section: str, schema: StructType) -> DataFrame:
            folders = [f"{self.root}/{folder}" for folder in manifest[section]]
            options = FORMAT_OPTIONS[manifest["format"]] | {"mode": "FAILFAST"}
            return self.spark.read.load(folders, manifest["format"], schema, **options)

        schema = StructType.fromJson(manifest["schema"])
        if not manifest["replaced_keys"]:
            return scan("rows", schema)
        key_cols = manifest["key"]
        rows = scan("rows", StructType(list(schema)).add(_VERSION, "long"))
        deletes_df = (
            scan(
                "replaced_keys",
                StructType([schema[name] for name in key_cols]).add(_VERSION, "long"),
            )
            .groupBy(*key_cols)
            .agg(F.max(_VERSION).alias("_replaced_in"))
        )
        is_superseded = coalesce(rows[_VERSION], lit(0)) < deletes_df["_replaced_in"]
        key_conditions = [rows[name] == deletes_df[name] for name in key_cols]
        return rows.join(
            deletes_df, [*key_conditions, is_superseded], "left_anti"
        ).drop(_VERSION)
