"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
)

WORD = r"[^\x20\x09-\x0D]+"
_MAX_RANK = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def valid_text() -> Column:
    """Make ``text`` safe to decode in Python: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def document_rank() -> Column:
    """Return the document sort key: ``doc_id``, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_RANK))


def logistic(weights: Sequence[float], features: Column) -> Column:
    """Compute the logistic regression probability for the array column ``features``.

    ``weights`` holds the intercept followed by one coefficient per feature.
    """
    intercept, *coefs = weights
    log_odds = sum((coef * features[i] for i, coef in enumerate(coefs)), lit(intercept))
    return 1 / (1 + exp(-log_odds))


def with_fields(df: DataFrame, fields: Column, keep_cols: str = "*") -> DataFrame:
    """Select ``keep_cols`` and add a struct's fields, replacing columns with the same name."""
    temp_col = "_" * (1 + max(map(len, df.select(keep_cols).columns)))
    # If selected directly alongside ``fields``, ``keep_cols`` could shadow the columns it reads.
    df = df.select(struct(keep_cols).alias("row"), fields.alias(temp_col)).select(
        "row.*", temp_col
    )
    names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in names}).drop(temp_col)
