"""Document- and host-level quality filters, using only built-in Spark functions.

If most of a host's documents fail, the rest are likely to be low quality too. Each host's failure
rate is first shrunk towards the global rate, so a small host is not rejected for a few bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count_if,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_parse_url,
    when,
)

from parcelweave.llm.columns import WORD, text_or_empty, extract_words
from parcelweave.operators.skew import lookup_join
from parcelweave.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
# Bounds on the prior's pseudo-count: at least that of a uniform prior, and always finite.
_PRIOR_DOCUMENTS = 2.0, 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, given by its ``mean`` and pseudo-count ``strength``."""

    mean: float
    strength: float

    def shrink(self, failures: Column, doc_count: Column) -> Column:
        return (failures + self.mean * self.strength) / (doc_count + self.strength)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def apply_quality_rules(
    documents: DataFrame,
    host: Column | str = "source",
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return the ``measure_documents`` metrics and quality flags for each input row.

    ``base_failed`` flags texts that are too short or too repetitive. ``host_failure_rate`` is the
    smoothed rate of such texts per ``host``, and ``host_rejected`` flags rates above the threshold.
    A document is ``kept`` if neither flag is set; a value exactly at a threshold passes.

    Null and empty texts have no words and fail. Documents without a host get a null rate and skip
    the host check. Duplicate rows each count, ids are passed through, and other columns are ignored.
    """
    too_short = col("n_words") < min_words
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    metrics_df = materialize(measure_documents(documents, host))
    metrics_df = metrics_df.withColumn("base_failed", too_short | repetitive)
    host_stats = materialize(
        metrics_df.where("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if("base_failed").alias("failures"))
    )
    smoothed_rate = fit_beta_prior(host_stats).shrink(col("failures"), col("documents"))
    host_rates = host_stats.select("host", smoothed_rate.alias("host_failure_rate"))
    host_rejected = coalesce(
        col("host_failure_rate") > max_host_failure_rate, lit(False)
    )
    return lookup_join(metrics_df, host_rates, ["host"], "left").select(
        *metrics_df.drop("host").columns,
        (~col("base_failed") & ~host_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )


def measure_documents(documents: DataFrame, host: Column | str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and quality metrics computed on each untruncated text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    words = col("words")
    lines = col("lines")
    text = col("text")
    df = documents.select("doc_id", host, text_or_empty()).toDF(
        "doc_id", "host", "text"
    )
    df = df.withColumn("words", extract_words(text)).withColumn(
        "triples", _sorted_trigrams(words)
    )
    df = df.withColumn(
        "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("triples")),
    }
    return df.select(
        "doc_id",
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` counts by the method of moments.

    Overdispersion relative to the binomial gives the intraclass correlation of documents on the
    same host (Kleinman, 1973). The lower the correlation, the stronger the prior.
    """
    doc_count = col("documents").cast("double")
    failures = col("failures").cast("double")
    terms = doc_count, failures, doc_count**2, failures**2 / doc_count
    n_hosts, n_docs, n_failed, size_sq_sum, rate_sq_sum = host_stats.agg(
        F.count("*"), *map(F.sum, terms)
    ).first()
    min_strength, max_strength = _PRIOR_DOCUMENTS
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or not 0 < mean < 1:
        return BetaPrior(mean, min_strength)
    chi_square = (rate_sq_sum - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (n_hosts - 1)) / (
        n_docs - size_sq_sum / n_docs - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = size(words) - 2
    shifted = (F.slice(words, start, count) for start in (1, 2, 3))
    return when(count > 0, sort_array(arrays_zip(*shifted, sequence(lit(1), count))))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def equals_next(i: Column) -> Column:
        first, second, third = (
            trigrams[i][field] == trigrams[i + 1][field] for field in "012"
        )
        return third & second & first

    def get_word_positions(i: Column) -> Column:
        return array(
            *(trigrams[i + j]["3"] + offset for j in (0, 1) for offset in range(3))
        )

    dup_indices = F.filter(sequence(lit(0), size(trigrams) - 2), equals_next)
    n_covered = size(
        array_distinct(flatten(transform(dup_indices, get_word_positions)))
    )
    return when(size(trigrams) > 1, n_covered).otherwise(0)
