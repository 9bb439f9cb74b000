"""Deduplicate, validate and extract downloaded ZIP archives.

An archives DataFrame has ``archive_id``, ``dataset``, ``file_name``, ``fetched_at``, and either the
file content in ``zip_bytes`` or its ``path``. Compressed members are not splittable, so each task
only streams out raw records; parsing runs downstream, in parallel.
"""

import hashlib
import io
import lzma
import posixpath
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    xxhash64,
)

from parcelweave.operators.skew import (
    lookup_join,
    materialize_if_large,
    repartition_if_small,
)
from parcelweave.sources.files import (
    create_in_task,
    list_files,
    open_in_task,
    qualify,
    iter_rows,
)
from parcelweave.sources.scratch import materialize
from parcelweave.sources.tables import arrow_batch, arrow_schema

# Required file extensions per dataset. An archive must have exactly one member for each.
REQUIRED_MEMBERS = {
    "taxes": ("csv",),
    "buildings": ("shp", "shx", "dbf"),
    "addresses": ("shp", "shx", "dbf"),
}
VERSION_ORDER = ("fetched_at", "archive_id")
USABLE, UNREADABLE = "usable", "unreadable"
SUPERSEDED = {
    "status": "superseded",
    "problem": "the same file was fetched again later",
}

_AUDIT_SCHEMA = (
    "archive_id bigint, dataset string, file_name string, size_bytes bigint, status string, "
    "problem string, row_count bigint"
)
_READ_BYTES = 1 << 20
# Exceptions the standard library raises for a corrupt or invalid ZIP file.
_CORRUPTION_ERRORS = (
    BadZipFile,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

ColumnBatch = Mapping[str, Sequence]


class UnusableDeliveryError(Exception):
    """A delivery cannot be loaded. ``status`` is the error category and ``problem`` the message."""

    def __init__(self, status: str, problem: str):
        super().__init__(status, problem)
        self.status, self.problem = status, problem


class ArchiveReader:
    """ZIP reader that raises ``UnusableDeliveryError`` when it encounters corrupt data."""

    def __init__(self, file: BinaryIO):
        # A storage I/O error should trigger a task retry rather than mark the archive as corrupt.
        self._damage = (
            (*_CORRUPTION_ERRORS, OSError)
            if isinstance(file, io.BytesIO)
            else _CORRUPTION_ERRORS
        )
        self._zip = self._checked(ZipFile, file)
        self._opened: dict[ZipInfo, _MemberStream] = {}
        self.files = [
            entry for entry in self._zip.infolist() if not entry.filename.endswith("/")
        ]

    def open(self, entry: ZipInfo) -> BinaryIO:
        self._opened[entry] = _MemberStream(
            self._checked(self._zip.open, entry), self._checked
        )
        return self._opened[entry]

    def verify(self) -> None:
        """Read every member to EOF to trigger checksum validation."""
        for entry in self._zip.infolist():
            member = self._opened.get(entry) or self.open(entry)
            while member.read(_READ_BYTES):
                pass

    def _checked(self, func: Callable, *args):
        try:
            return func(*args)
        except self._damage as error:
            raise UnusableDeliveryError(
                UNREADABLE, f"{type(error).__name__}: {error}"
            ) from error


@dataclass(frozen=True)
class _MemberStream:
    content: BinaryIO
    checked: Callable

    def read(self, size: int) -> bytes:
        return self.checked(self.content.read, size)

    def seek(self, offset: int) -> None:
        """Seek by reading, since a native forward seek would disable checksum validation."""
        if offset < self.content.tell():
            self.checked(self.content.seek, 0)
        while self.read(min(offset - self.content.tell(), _READ_BYTES)):
            pass


@dataclass(frozen=True)
class UnpackResult:
    """One ``audit`` row per archive, and the extracted ``rows`` numbered by ``row_no``."""

    audit: DataFrame
    rows: DataFrame

    @property
    def unusable(self) -> DataFrame:
        return self.audit.where(col("status") != USABLE).drop("row_count")

    def sound_rows(self) -> DataFrame:
        """Return ``rows``, excluding partial output from archives that failed mid-read."""
        failed_df = self.audit.where((col("status") != USABLE) & (col("row_count") > 0))
        status_df = materialize_if_large(failed_df.select("archive_id", "status"))
        joined_df = lookup_join(self.rows, status_df, ["archive_id"], "left")
        return joined_df.where(col("status").isNull()).drop("status")


def read_download_folder(spark: SparkSession, download_dir: str) -> DataFrame:
    """List the ZIP files under ``download_dir`` as an archives DataFrame, with no file size limit.

    The dataset is inferred from the file name prefix, falling back to the parent directory prefix.
    """
    dataset_pattern = "|".join(REQUIRED_MEMBERS)
    dataset_from_file, dataset_from_dir = (
        nullif(
            regexp_extract(lower("path"), rf"/({dataset_pattern}){suffix}\z", 1),
            lit(""),
        )
        for suffix in ("[^/]*", "[^/]*/[^/]*")
    )
    modified_at = col("modificationTime").cast("timestamp_ntz")
    return (
        list_files(spark, download_dir)
        .where(lower("path").endswith(".zip"))
        .withColumn(
            "file_name", replace("path", lit(f"{qualify(spark, download_dir)}/"))
        )
        .select(
            xxhash64("file_name", "modificationTime", "length").alias("archive_id"),
            coalesce(dataset_from_file, dataset_from_dir, lit("unknown")).alias(
                "dataset"
            ),
            "file_name",
            convert_timezone(None, lit("UTC"), modified_at).alias("fetched_at"),
            "path",
        )
    )


def mark_superseded(archives: DataFrame) -> DataFrame:
    """Add a ``superseded`` column if missing: true when the same file has a later download."""
    if "superseded" in archives.columns:
        return archives
    latest_id = F.max(F.struct(*VERSION_ORDER))["archive_id"].alias("archive_id")
    latest_df = archives.groupBy("dataset", "file_name").agg(latest_id)
    superseded_df = archives.select("archive_id").join(
        latest_df, "archive_id", "left_anti"
    )
    flags_df = materialize_if_large(superseded_df).withColumn("superseded", lit(True))
    return archives.join(flags_df, "archive_id", "left")


def audit_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's ``status``: superseded, unreadable, incomplete or usable."""

    def validate_members(archive: dict, reader: ArchiveReader) -> Iterator[ColumnBatch]:
        _find_required_members(archive["dataset"], reader)
        yield from ()

    return _scan(mark_superseded(archives), validate_members, _AUDIT_SCHEMA).drop(
        "row_count"
    )


def read_usable(
    archives: DataFrame, read_fn: Callable[..., Iterator[ColumnBatch]], schema: str
) -> UnpackResult:
    """Call ``read_fn`` on each usable archive, passing its required members keyed by extension.

    ``read_fn`` yields column batches matching ``schema``. Members are decompressed only once, so an
    archive may fail validation after emitting rows. Use ``sound_rows`` to exclude those rows.
    """

    def read_members(archive: dict, reader: ArchiveReader) -> Iterator[ColumnBatch]:
        members = _find_required_members(archive["dataset"], reader)
        yield from read_fn(
            **{ext: reader.open(entry) for ext, entry in members.items()}
        )

    return _unpack(mark_superseded(archives), read_members, schema)


def stage_members(
    archives: DataFrame, staging_dir: str, pattern: str = "*"
) -> UnpackResult:
    """Extract members matching ``pattern`` to ``staging_dir/<archive_id>/`` and return a manifest.

    Nested directories are flattened. Name collisions are resolved by prefixing the member number.
    """
    staging_dir = qualify(archives.sparkSession, staging_dir)

    def stage_archive(archive: dict, reader: ArchiveReader) -> Iterator[ColumnBatch]:
        # Staging cannot be rolled back, so verify the whole archive first.
        reader.verify()
        used_names = {"", ".", ".."}
        for member_no, member in enumerate(reader.files, 1):
            name = staged_name = posixpath.basename(member.filename)
            if name != pattern and not fnmatchcase(name, pattern):
                continue
            while staged_name in used_names:
                staged_name = f"{member_no}-{staged_name}"
            used_names.add(staged_name)
            path = f"{staging_dir}/{archive['archive_id']}/{staged_name}"
            source = reader.open(member)
            digest = hashlib.sha256()
            with create_in_task(path) as target:
                while chunk := source.read(_READ_BYTES):
                    digest.update(chunk)
                    target.write(chunk)
                size = target.tell()
            yield {
                "member_no": [member_no],
                "member_name": [name],
                "member_bytes": [size],
                "sha256": [digest.hexdigest()],
                "staged_path": [path],
            }

    schema = "member_no int, member_name string, member_bytes bigint, sha256 string, staged_path string"
    return _unpack(archives, stage_archive, schema)


def _unpack(archives: DataFrame, visitor: Callable, schema: str) -> UnpackResult:
    scanned_df = materialize(
        _scan(archives, visitor, f"{_AUDIT_SCHEMA}, row_no bigint, {schema}")
    )
    is_audit = col("status").isNotNull()
    return UnpackResult(
        scanned_df.where(is_audit).select(*arrow_schema(_AUDIT_SCHEMA).names),
        scanned_df.where(~is_audit).select(
            "archive_id", "row_no", *arrow_schema(schema).names
        ),
    )


def _scan(
    archives: DataFrame,
    visitor: Callable[[dict, ArchiveReader], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """For each archive, emit the rows produced by ``visitor`` followed by one audit row."""
    pa_schema = arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in iter_rows(batches):
            audit = {
                name: archive[name] for name in ("archive_id", "dataset", "file_name")
            }
            row_count = 0
            with _open_archive(archive) as file:
                audit |= {"size_bytes": file.seek(0, io.SEEK_END), "status": USABLE}
                try:
                    if archive.get("superseded"):
                        raise UnusableDeliveryError(**SUPERSEDED)
                    for columns in _visit_and_verify(
                        visitor, archive, ArchiveReader(file)
                    ):
                        row_numbers = (
                            row_count + 1 + np.arange(len(next(iter(columns.values()))))
                        )
                        row_count += len(row_numbers)
                        batch_data = {"row_no": row_numbers, **columns}
                        yield arrow_batch(
                            pa_schema, batch_data, archive_id=archive["archive_id"]
                        )
                except UnusableDeliveryError as error:
                    audit |= {"status": error.status, "problem": error.problem}
            yield arrow_batch(pa_schema, {}, **audit, row_count=row_count)

    return repartition_if_small(archives, "archive_id").mapInArrow(
        scan_partition, schema
    )


def _visit_and_verify(
    visitor: Callable, archive: dict, reader: ArchiveReader
) -> Iterator[ColumnBatch]:
    """Run ``visitor`` and verify checksums. Corruption overrides any other delivery error."""
    try:
        yield from visitor(archive, reader)
    except UnusableDeliveryError as error:
        if error.status != UNREADABLE:
            reader.verify()
        raise
    reader.verify()


def _open_archive(archive: dict) -> BinaryIO:
    if "zip_bytes" in archive:
        return io.BytesIO(archive["zip_bytes"])
    return open_in_task(archive["path"])


def _find_required_members(dataset: str, reader: ArchiveReader) -> dict[str, ZipInfo]:
    if dataset not in REQUIRED_MEMBERS:
        raise UnusableDeliveryError("incomplete", f"no dataset is called {dataset!r}")
    members = {}
    for ext in REQUIRED_MEMBERS[dataset]:
        matches = [m for m in reader.files if m.filename.lower().endswith(f".{ext}")]
        if len(matches) != 1:
            raise UnusableDeliveryError(
                "incomplete", f"it has {len(matches)} .{ext} members instead of one"
            )
        members[ext] = matches[0]
    return members
