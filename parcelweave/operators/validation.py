"""Hold delivered values to their declared types and widths. Nothing is ever cut to fit."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    rtrim,
    size,
    struct,
    substring,
    transform,
    when,
)

from parcelweave.functions.text import stored_length
from parcelweave.schemas import Field

# A cast also skips tabs and other control characters around a number, which the dialect does not.
_INTEGER_CHARS = " +-0123456789"


class SchemaViolation(ValueError):
    """A strict job met a value that breaks its declaration."""


def require_columns(rows: DataFrame, columns: Sequence[str], role: str) -> None:
    """Fail early, and by name, if a table lacks columns that its role needs."""
    if absent := [name for name in columns if name not in rows.columns]:
        raise ValueError(f"the {role} table lacks the columns {', '.join(absent)}")


def require_no_violations(offenders: DataFrame, problem: str) -> None:
    """Raise ``SchemaViolation`` with an example if there are offending rows."""
    if example := offenders.first():
        raise SchemaViolation(f"{problem}: {example.asDict(recursive=True)}")


def violations(values: Column, fields: Sequence[Field]) -> Column:
    """What is wrong with an array of text values, as ``(field_no, reason, raw_value)`` structs.

    The reason is ``integer`` or ``width``, or else there is just one: ``unclosed_quote`` if the
    array is null, and ``field_count`` if it has another length than ``fields``.
    """
    widths = expr(f"array({', '.join(str(field.width or 0) for field in fields)})")

    def violation(field_no: Column, reason: Column, value: Column) -> Column:
        return struct(
            field_no.alias("field_no"), reason.alias("reason"), value.alias("raw_value")
        )

    def check(value: Column, index: Column) -> Column:
        no_integer = value.try_cast("int").isNull() | (
            btrim(value, lit(_INTEGER_CHARS)) != ""
        )
        return (
            when(value.isNull(), None)
            .when(
                widths[index] == 0,
                when(no_integer, violation(index + 1, lit("integer"), value)),
            )
            .when(
                stored_length(value) > widths[index],
                violation(index + 1, lit("width"), value),
            )
        )

    reason = when(values.isNull(), "unclosed_quote").otherwise("field_count")
    miscounted = violation(lit(0), reason, lit(None).cast("string"))
    checked = array_compact(transform(values, check))
    return when(size(values) == len(fields), checked).otherwise(array(miscounted))


def typed_columns(values: Column, fields: Sequence[Field]) -> list[Column]:
    """The declared columns, from an array of text values that has no ``violations``."""

    def typed(value: Column, field: Field) -> Column:
        if field.width is None:
            return value.try_cast("int")
        return rtrim(value) if field.padded else substring(value, 1, field.width)

    return [
        typed(get(values, place), field).alias(field.name)
        for place, field in enumerate(fields)
    ]


def find_overlong_rows(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """The rows that exceed a width, whole, with the names of their ``overlong_columns``."""
    names = [when(stored_length(name) > width, name) for name, width in widths.items()]
    flagged = rows.withColumn("overlong_columns", array_compact(array(*names)))
    return flagged.where(coalesce(*names).isNotNull())


def width_report(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """For each declared column: how many values it has, how many are too long, and the longest."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            lit(width).alias("declared_width"),
            count(name).alias("filled"),
            count_if(col(name) > width).alias("violations"),
            F.max(name).alias("longest"),
        )
        for name, width in widths.items()
    ]
    lengths = rows.select(*(stored_length(name).alias(name) for name in widths))
    return lengths.agg(array(*summaries).alias("columns")).select(inline("columns"))
