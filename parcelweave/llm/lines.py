"""Deduplicate runs of lines across a corpus using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from parcelweave.functions import with_pushdown_barrier
from parcelweave.llm.columns import WORD, document_rank, text_or_empty, with_fields
from parcelweave.sources.scratch import materialize

WINDOW_LINES = 3
_DOCUMENT_KEY = ["rank", "text_hash"]


def remove_repeated_lines(
    documents: DataFrame, window: int = WINDOW_LINES
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` lines that has an earlier occurrence.

    Lines are split on line feeds and compared exactly. Blank lines do not count towards a window,
    and are removed only inside a duplicate one. Occurrences are ordered by document id, then by
    start position in the input text. Adds ``n_lines``, ``n_removed_lines`` and ``removed_spans``,
    which holds half-open ranges of zero-based line numbers.

    Every row is returned. Null and empty texts have no lines and are left unchanged, as are texts
    shorter than a window. Null ids sort last, and ties on id are broken by a hash of the text. Rows
    with the same id and text are treated as one document and all get the same result.

    Only the first occurrence of each window is joined back to its document, so all other windows
    are implicitly duplicates. A frequent window is thus aggregated map-side and never a join key.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    rows = documents.select(
        document_rank().alias("rank"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    # AQE can split a partition skewed by duplicate rows only if the aggregate is materialized. Its
    # arrays are far larger in memory than on disk, so it must not be broadcast.
    first_occurrences = materialize(
        _find_first_occurrences(_with_lines(rows, window), window)
    ).hint("merge")
    rows = _with_lines(rows.join(first_occurrences, _DOCUMENT_KEY, "left"), window)

    nonblank = col("filled")
    lines = col("lines")
    removed = col("removed")
    duplicates = array_except("starts", coalesce("firsts", array()))
    ranges = transform(
        duplicates, lambda i: sequence(nonblank[i], nonblank[i + window - 1])
    )
    rows = rows.withColumn("removed", array_distinct(flatten(ranges)))
    retained = transform(
        array_except(_index_range(size(lines)), removed), lambda i: lines[i]
    )
    text = when(size(removed) > 0, array_join(retained, "\n")).otherwise(
        col("row.text")
    )
    result = struct(
        text.alias("text"),
        size(lines).cast("long").alias("n_lines"),
        size(removed).cast("long").alias("n_removed_lines"),
        _merge_into_spans(removed).alias("removed_spans"),
    )
    # Block predicate pushdown: a filter on the result would otherwise re-split the text per line.
    return with_fields(rows, with_pushdown_barrier(result), "row.*")


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _with_lines(rows: DataFrame, window: int) -> DataFrame:
    """Add ``lines``, ``filled`` (non-blank line indices) and window ``starts`` into ``filled``."""
    text = text_or_empty("row.text")
    lines = col("lines")
    return (
        rows.withColumn("lines", when(text != "", split(text, "\n")).otherwise(array()))
        .withColumn(
            "filled",
            F.filter(_index_range(size(lines)), lambda i: lines[i].rlike(WORD)),
        )
        .withColumn("starts", _index_range(size("filled") - window + 1))
    )


def _find_first_occurrences(rows: DataFrame, window: int) -> DataFrame:
    """Return, per document, the start positions of windows with no earlier occurrence."""

    def hash_window(start: Column) -> Column:
        lines = [
            col("lines")[col("filled")[start + offset]] for offset in range(window)
        ]
        return struct(
            *(xxhash64(lit(half), *lines).alias(half) for half in ("high", "low"))
        )

    windows = rows.select(*_DOCUMENT_KEY, posexplode(transform("starts", hash_window)))
    return (
        windows.groupBy("col.high", "col.low")
        .agg(F.min(struct(*_DOCUMENT_KEY, "pos")).alias("first"))
        .select("first.*")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list("pos").alias("firsts"))
    )


def _merge_into_spans(numbers: Column) -> Column:
    """Merge consecutive values of an ascending array into half-open ranges."""
    starts = F.filter(
        numbers, lambda number, i: ~get(numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: ~get(numbers, i + 1).eqNullSafe(number + 1)
    )
    spans = zip_with(starts, ends, lambda start, last: struct(start, last + 1))
    return spans.cast("array<struct<start: long, end: long>>")
