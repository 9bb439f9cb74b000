"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Results are
checkpointed to Parquet between stages, so losing an executor only recomputes part of one stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from parcelweave.llm.columns import WORD, text_or_empty
from parcelweave.llm.lines import remove_repeated_lines
from parcelweave.llm.near_duplicates import drop_near_duplicates
from parcelweave.llm.packing import pack_documents, tokenize_documents, with_checksums
from parcelweave.llm.substrings import remove_repeated_passages
from parcelweave.llm.tables import (
    read_documents,
    read_training_labels,
    table_signatures,
)
from parcelweave.llm.toxicity import fit_toxicity_model
from parcelweave.operators.skew import repartition_if_small
from parcelweave.sources.scratch import scratch_scope
from parcelweave.sources.store import TableStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return model.keep_clean(repartition_if_small(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence."""
    return _apply_text_removal(docs, remove_repeated_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of at least twenty words, keeping the first occurrence."""
    return _apply_text_removal(docs, remove_repeated_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 1,024-token sequences, returning each chunk's ids and position."""
    return with_checksums(
        pack_documents(tokenize_documents(repartition_if_small(docs)))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, saving each output by stage name.

    Null and empty texts pass through and are packed as a single end token. An empty table yields
    no chunks, and extra columns are preserved up to the last stage.

    With ``resume``, a stage is skipped if ``output_dir`` already has its output for the same input,
    so an interrupted run picks up where it stopped. Disable it after a code or tokenizer change.
    """
    store = TableStore(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    lineage = table_signatures(spark, sf_dir)
    for name, stage in STAGES:
        if not resume or store.notes(name) != lineage:
            with scratch_scope(spark):
                store.replace(name, stage(spark, docs, sf_dir), lineage)
        docs = store.read(name)
        lineage = {name: store.version(name)}
    return docs


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``remove_fn``, update ``n_chars``, and drop modified documents with no words left."""
    row = struct("*").withField("text", lit(""))
    cleaned_df = remove_fn(docs.select("doc_id", "text", row.alias("row")))
    is_unchanged = size("removed_spans") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    filtered_df = cleaned_df.where(is_unchanged | text_or_empty().rlike(WORD))
    return filtered_df.select(row.alias("row")).select("row.*")
