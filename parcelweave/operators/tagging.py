"""Train a tagger for free-text addresses from records whose components are known.

A naive Bayes model classifies each word by its text, shape, neighbors and position. Training takes
a single pass, and feature hashing keeps the model size independent of the vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    upper,
)

from parcelweave.functions.text import words
from parcelweave.operators.training import InsufficientLabelsError
from parcelweave.sources.store import TableStore

_NUM_HASH_FEATURES = 1 << 16
_SMOOTHING = 0.01


def tagged_words(component_cols: Sequence[str]) -> Column:
    """Tokenize columns in order into ``(word, part)`` structs; ``part`` is the column index."""

    def tag_column(index: int, name: str) -> Column:
        tokens = words(coalesce(name, lit("")))
        return transform(
            tokens, lambda word: struct(word.alias("word"), lit(index).alias("part"))
        )

    return concat(
        *(tag_column(*indexed_col) for indexed_col in enumerate(component_cols))
    )


@dataclass(frozen=True)
class WordTagger:
    tags: Sequence[str]
    model: NaiveBayesModel

    @classmethod
    def train(cls, records: DataFrame, component_cols: Sequence[str]) -> Self:
        """Train on the words in ``component_cols``, labelling each with its column name."""
        # The model only indexes classes that occur in the training data.
        has_words = records.agg(
            *(bool_or(col(name).rlike(r"\S")) for name in component_cols)
        ).first()
        if not any(has_words):
            raise InsufficientLabelsError("the records have no words to learn from")
        sequences_df = records.select(tagged_words(component_cols).alias("tagged"))
        training_df = _with_features(
            sequences_df.withColumn("words", col("tagged.word"))
        )
        label = col("tagged.part")[col("word_no") - 1].cast("double")
        # Declaring the classes in metadata saves MLlib a pass over the data to count them.
        label = label.alias(
            "label",
            metadata={"ml_attr": {"type": "nominal", "vals": list(component_cols)}},
        )
        model = NaiveBayes(smoothing=_SMOOTHING).fit(
            training_df.select("features", label)
        )
        return cls(
            [name for name, seen in zip(component_cols, has_words) if seen], model
        )

    def tag(self, sequences_df: DataFrame) -> DataFrame:
        """Return one row per element of ``words``, with ``word_no``, ``word`` and ``tag``."""
        predictions_df = self.model.transform(_with_features(sequences_df))
        tag = lit(list(self.tags))[col("prediction").cast("int")]
        return predictions_df.select(
            *sequences_df.drop("words").columns, "word_no", "word", tag.alias("tag")
        )

    def save(self, store: TableStore, name: str = "tagger") -> None:
        folder = store.new_folder(name)
        self.model.save(folder)
        store.save_document(
            name, {"tags": self.tags, "model": folder.removeprefix(store.root)}
        )

    @classmethod
    def load(cls, store: TableStore, name: str = "tagger") -> Self:
        document = store.load_document(name)
        return cls(
            document["tags"], NaiveBayesModel.load(store.root + document["model"])
        )


def _word_shape(word: Column) -> Column:
    """Collapse digit runs and runs of 7+ letters: 120-124 becomes ``9-9`` and HALSTED ``a``."""
    return regexp_replace(regexp_replace(word, "[0-9]+", "9"), r"\p{L}{7,}", "a")


def _with_features(sequences_df: DataFrame) -> DataFrame:
    position = col("place")

    def get_at_offset(column: str, offset: int) -> Column:
        return coalesce(get(column, position + offset), lit(""))

    position_from_end = size("words") - position
    features = {
        "word": [get_at_offset("upper", 0)],
        "shape": [get_at_offset("shapes", 0)],
        "after": [get_at_offset("shapes", -1)],
        "before": [get_at_offset("shapes", 1)],
        "shape after": [get_at_offset("shapes", 0), get_at_offset("shapes", -1)],
        "shape before": [get_at_offset("shapes", 0), get_at_offset("shapes", 1)],
        "shape from start": [get_at_offset("shapes", 0), position],
        "shape from end": [get_at_offset("shapes", 0), position_from_end],
    }
    exploded_df = (
        sequences_df.withColumn("upper", transform("words", lambda word: upper(word)))
        .withColumn("shapes", transform("upper", _word_shape))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .where(position.isNotNull())
        .withColumn("word_no", position + 1)
        .withColumn(
            "clues", array(*(concat_ws("\t", lit(k), *v) for k, v in features.items()))
        )
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="clues", outputCol="features"
    )
    return hashing_tf.transform(exploded_df)
