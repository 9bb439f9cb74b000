"""Jobs that apply one operator to the full ``documents`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from parcelweave.llm.byte_pairs import encode_documents, read_ranks
from parcelweave.llm.columns import text_or_empty, extract_words
from parcelweave.llm.digest_index import DigestIndex
from parcelweave.llm.licenses import scan_licenses
from parcelweave.llm.lines import remove_repeated_lines
from parcelweave.llm.near_duplicates import near_duplicate_groups
from parcelweave.llm.packing import pack_documents, tokenize_documents, with_checksums
from parcelweave.llm.quality_model import fit_quality_model, measure_signals
from parcelweave.llm.quality_rules import apply_quality_rules
from parcelweave.llm.shingles import SimilarityConfig
from parcelweave.llm.substrings import remove_repeated_passages
from parcelweave.llm.tables import is_held_out, read_documents, read_training_labels
from parcelweave.llm.toxicity import THRESHOLD, fit_toxicity_model
from parcelweave.operators.skew import repartition_if_small
from parcelweave.sources.scratch import materialize

# Favor recall: dropping a high-quality document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the rest."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    kept_digest = sha2(array_join(extract_words(text_or_empty()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str, shingle_words: int = 2) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document's text."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Fit a quality model on positive examples and the full corpus, then score every document."""
    documents = repartition_if_small(read_documents(spark, data_dir))
    corpus = materialize(measure_signals(documents).select("doc_id", "signals"))
    positive_labels = read_training_labels(spark, data_dir).where("quality = 1")
    model = fit_quality_model(
        corpus.join(positive_labels, "doc_id", "left_semi"), corpus
    )
    return _select_predictions(model.score(corpus), "quality", threshold)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a toxicity model on documents labelled toxic or clean, then score every document."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity_model(documents, read_training_labels(spark, data_dir))
    return _select_predictions(
        model.score(repartition_if_small(documents)), "toxicity", threshold
    )


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(), col(score_col).alias("score"), predicted
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license. The table must also have a ``path`` column."""
    return scan_licenses(repartition_if_small(read_documents(spark, data_dir)))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    documents = repartition_if_small(read_documents(spark, data_dir))
    return encode_documents(
        documents, read_ranks(spark, ranks_file), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find the canonical document for each text. Set ``index_dir`` to deduplicate across runs."""
    return DigestIndex(spark, index_dir).deduplicate(
        repartition_if_small(read_documents(spark, data_dir))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and filter decision, using ``source`` as its host."""
    return apply_quality_rules(repartition_if_small(read_documents(spark, data_dir)))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    documents = repartition_if_small(read_documents(spark, data_dir))
    return with_checksums(
        pack_documents(tokenize_documents(documents, tokenizer_file))
    ).drop("ids")
