"""File I/O utilities for shared storage.

Functions that take a SparkSession use the Hadoop API for metadata and small files. The others run
on executors, where only Arrow file systems are available, and expect paths from ``qualify``.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_PARTS_PER_CALL = 500


def _path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = _path_class(spark)(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves identically on every node."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def signature(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of ``path`` that changes when files are added, removed or replaced."""
    fs, jvm_path = hadoop_path(spark, path)
    summary = fs.getContentSummary(jvm_path)
    status = fs.getFileStatus(jvm_path)
    return (
        f"{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list non-empty files with their ``path``, ``length`` and ``modificationTime``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return files_df.drop("content")


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    staging_path = make_staging_path(spark, path)
    fs, jvm_path = hadoop_path(spark, staging_path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_staged_file(spark, staging_path, path)


def make_staging_path(spark: SparkSession, path: str) -> str:
    """Return a hidden staging path next to ``path``. Raise if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    parent_dir, name = posixpath.split(qualify(spark, path))
    return f"{parent_dir}/_draft-{uuid.uuid4().hex}-{name}"


def commit_staged_file(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the fully written staging file ``draft`` to its final ``path``."""
    fs, source = hadoop_path(spark, draft)
    _, target = hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def _mounted_path(uri: str) -> str | None:
    scheme, _, rest = uri.partition(":")
    return "/" + rest.lstrip("/") if scheme == "file" else None


def _arrow_path(uri: str) -> tuple[FileSystem, str]:
    if local_path := _mounted_path(uri):
        return LocalFileSystem(), local_path
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_in_task(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _arrow_path(uri)
    return fs.open_input_file(path)


def create_in_task(uri: str) -> pa.NativeFile:
    """Create or truncate a file for writing, creating its parent directory if needed."""
    fs, path = _arrow_path(uri)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dicts, copying them out of each batch one at a time.

    Intended for DataFrames where each row represents a file or a large file fragment.
    """
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _write_at_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fragment in iter_rows(batches):
        path = _mounted_path(fragment["path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.seek(fragment["offset"])
            file.write(fragment["content"])
    yield from ()


def _write_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, fragments in groupby(iter_rows(batches), itemgetter("path")):
        with create_in_task(path) as file:
            for fragment in fragments:
                file.write(fragment["content"])
    yield from ()


def allows_offset_writes(uri: str) -> bool:
    """Return whether tasks can write one file concurrently (mounted storage, not object stores)."""
    return _mounted_path(uri) is not None


def supports_concat(spark: SparkSession, uri: str) -> bool:
    """Return whether the file system can concatenate closed files, as HDFS does without copying."""
    fs, jvm_path = hadoop_path(spark, uri)
    return fs.hasPathCapability(jvm_path, "fs.capability.paths.concat")


def assemble_files(fragments: DataFrame, destination: str) -> None:
    """Assemble ``(path, offset, content)`` fragments into files at or under ``destination``.

    Tasks write fragments in parallel, either at their offsets or as part files that the file system
    concatenates. If neither is supported, a single task writes each file's bytes sequentially. Task
    retries are idempotent.
    """
    fragments = fragments.select("path", "offset", "content")
    if allows_offset_writes(destination):
        write_df = fragments.mapInArrow(_write_at_offsets, "path string")
    elif supports_concat(fragments.sparkSession, destination):
        return _concat_written_files(
            fragments.mapInArrow(_write_parts, "path string, part string")
        )
    else:
        sorted_df = fragments.repartition("path").sortWithinPartitions("path", "offset")
        write_df = sorted_df.mapInArrow(_write_in_order, "path string")
    write_df.write.format("noop").mode("append").save()


def _write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fragment in iter_rows(batches):
        part_path = (
            f"{fragment['path']}.{fragment['offset']:020d}"
            if fragment["content"]
            else ""
        )
        if part_path:
            with create_in_task(part_path) as file:
                file.write(fragment["content"])
        yield pa.record_batch({"path": [fragment["path"]], "part": [part_path]})


def _concat_written_files(parts_df: DataFrame) -> None:
    spark = parts_df.sparkSession
    part_rows = (
        parts_df.repartition("path")
        .sortWithinPartitions("path", "part")
        .toLocalIterator()
    )
    for path, rows in groupby(part_rows, itemgetter("path")):
        _concat_parts(spark, path, (row["part"] for row in rows if row["part"]))


def _concat_parts(spark: SparkSession, path: str, parts: Iterator[str]) -> None:
    """Recursively concatenate part batches into new files, as some file systems cannot append."""
    merged_paths = []
    while batch := list(islice(parts, _PARTS_PER_CALL)):
        merged_paths.append(f"{batch[0]}-on")
        _concat_part_batch(spark, merged_paths[-1], batch)
    if len(merged_paths) > _PARTS_PER_CALL:
        _concat_parts(spark, path, iter(merged_paths))
    else:
        _concat_part_batch(spark, path, merged_paths)


def _concat_part_batch(spark: SparkSession, path: str, parts: list[str]) -> None:
    fs, target = hadoop_path(spark, path)
    sources = spark.sparkContext._gateway.new_array(_path_class(spark), len(parts))
    sources[:] = list(map(_path_class(spark), parts))
    fs.create(target, False).close()
    if parts:
        fs.concat(target, sources)
    # Some file systems do not delete the source files after concatenation.
    for part in sources:
        fs.delete(part, False)
