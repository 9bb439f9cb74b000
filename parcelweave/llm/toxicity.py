"""Score texts for toxic words, including those obfuscated with spaces or inserted characters.

A string-kernel support vector machine scores individual words, and a text's score comes from its
top-scoring words, so one toxic sentence is not diluted by a long document. Labels apply to whole
texts, whether sentences or documents. Training therefore treats a text as a bag of words: a clean
bag has no toxic word, and a toxic bag has at least one (Andrews et al., "Support Vector Machines
for Multiple-Instance Learning", NIPS 2002).
"""

import logging
import random
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from parcelweave.functions import arrays
from parcelweave.llm.columns import logistic, valid_text
from parcelweave.llm.hashing import GOLDEN_GAMMA, mix64
from parcelweave.llm.logistic import fit_logistic
from parcelweave.llm.string_kernel import KernelMachine
from parcelweave.llm.words import map_texts, memoized, split_words
from parcelweave.operators.skew import repartition_if_small
from parcelweave.sources.scratch import materialize, scratch_scope

TEXTS_PER_LABEL = 4000
THRESHOLD = 0.5
# Number of top-scoring distinct words used to score a text.
TOP_K_WORDS = 3
NUM_LANDMARKS = 512

# Clean words added per training iteration, and the number of iterations.
_CLEAN_WORDS, _FITS = 1500, 3
# P-value thresholds for treating a word as toxic: outright, or only if it resembles a toxic word.
_CERTAIN_LUCK, _LIKELY_LUCK = 1e-4, 0.01
# Any other word must cover more toxic texts than this, or be the top-scoring word of one.
_MIN_GAIN = 2
# A candidate word is at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 30
# Maximum number of candidate words two texts can share without counting as near duplicates.
_SHARED_BY_CHANCE = 20
# Jaccard similarity threshold for near duplicates, and the MinHash size used to estimate it.
_COPY_OVERLAP, _SKETCH_HASHES = 0.6, 128
# A word with a margin above this is considered similar to a toxic word.
_SIMILAR_WORD_MARGIN = -0.5
_WORD_COST, _DISGUISE_COST = 20.0, 5.0
# Tokens longer than this are split into chunks that are scored separately.
_PIECE_BYTES = 48

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``calibration`` maps top-k word features to log-odds, intercept first."""

    machine: KernelMachine
    calibration: Sequence[float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability that a text is toxic, considering all of its words.

        Null and empty texts score like any text without a suspicious word. Rows are scored
        independently, so ids and duplicates have no effect and no shuffle is needed.
        """
        features_df = documents.withColumn(
            "toxicity", _toxicity_features(documents, self.machine)
        )
        return features_df.withColumn(
            "toxicity", logistic(self.calibration, col("toxicity"))
        )

    def keep_clean(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored = self.score(documents.select("text", struct("*").alias("row")))
        return scored.where(col("toxicity") < threshold).select("row.*")

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        return cls(KernelMachine(**document["machine"]), document["calibration"])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = TEXTS_PER_LABEL,
    landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Samples at most ``texts_per_label`` texts per class by id hash. Null labels and ids are skipped,
    conflicting labels resolve to toxic, and duplicate ids resolve to the last text in sort order.
    If a class is missing or no word separates the classes, the model predicts the toxic base rate
    for every text.

    Near duplicates count once towards a word's support, and every toxic word found in the sample is
    learned. ``landmarks`` bounds only the rank of the kernel approximation. Up to half of the
    landmarks go to toxic words, which share landmarks if there are too few. Training uses
    ``8 * landmarks`` bytes per character of each toxic word.
    """
    if landmarks < 2:
        raise ValueError("at least two landmarks are needed")
    doc_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    with scratch_scope(documents.sparkSession):
        doc_labels = materialize(doc_labels.agg((F.max("toxic") == 1).alias("toxic")))
        class_samples = [
            doc_labels.where(label)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(texts_per_label)
            for label in ("toxic", "NOT toxic")
        ]
        sampled_labels = broadcast(class_samples[0].union(class_samples[1]))
        texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        sample = materialize(
            texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        counts = count_if("toxic"), count_if(~col("toxic"))
        (num_toxic, num_clean), (total_toxic, total_clean) = (
            df.agg(*counts).first() for df in (sample, doc_labels)
        )
        machine = (
            _fit_machine(repartition_if_small(sample), landmarks)
            if num_toxic and num_clean
            else None
        )
        if machine is None:
            log.warning(
                "%d toxic and %d clean texts teach no insult", num_toxic, num_clean
            )
            log_odds = float(np.log((num_toxic + 0.01) / (num_clean + 1)))
            return ToxicityModel(
                KernelMachine([], [], -1.0), [log_odds, *[0.0] * TOP_K_WORDS]
            )
        feature_rows = (
            repartition_if_small(sample)
            .select("toxic", _toxicity_features(sample, machine))
            .collect()
        )
    is_toxic, features = map(np.array, zip(*sorted(feature_rows)))
    # Reweight the sample to match the class distribution of all labelled texts.
    weights = np.where(is_toxic, total_toxic / num_toxic, total_clean / num_clean)
    calibration = fit_logistic(
        features, is_toxic, weights / weights.sum(), penalty=1e-3
    )
    return ToxicityModel(machine, calibration.tolist())


def _fit_machine(sample: DataFrame, landmarks: int) -> KernelMachine | None:
    words = sort_array(map_texts(_distinct_words, valid_text(), "array<string>"))
    bags = materialize(
        sample.withColumn("words", words)
        .groupBy("toxic", "words")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    num_toxic, num_clean = bags.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    vocabulary = materialize(
        repartition_if_small(bags)
        .select("doc_id", "toxic", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count_if(~col("toxic")).alias("clean"),
            collect_list(when(col("toxic"), col("doc_id"))).alias("holders"),
        )
    )
    is_candidate = size("holders") / num_toxic >= _MIN_LIFT * col("clean") / num_clean
    postings = vocabulary.where(is_candidate).select(
        "word", size("holders").alias("texts"), explode("holders").alias("doc_id")
    )
    texts = _compute_text_weights(bags.where("toxic"), postings)
    if not texts.num_rows:
        return None
    candidates = _CandidateWords.with_evidence(
        postings, texts, num_toxic / (num_toxic + num_clean)
    )
    # The only candidate word in a toxic text is treated as toxic, however rare it is.
    seeds = {*candidates.seeds(), *texts["only_suspect"].drop_null().to_pylist()}
    # Fall back to all candidates if none qualifies as a seed.
    seeds = seeds or set(postings.select("word").toArrow()["word"].to_pylist())
    clean_vocabulary = vocabulary.where(~is_candidate).select("word", "clean")

    def mine_negatives(machine: KernelMachine | None) -> list[str]:
        rank = col("clean")
        if machine:
            rank = map_texts(partial(_word_margins, machine), col("word"), "double")
        ranked = repartition_if_small(clean_vocabulary).withColumn("rank", rank)
        return _collect_top_words(ranked, col("rank"), _CLEAN_WORDS)["word"].to_pylist()

    def mine_positives(machine: KernelMachine) -> set[str]:
        """Return high-margin candidates that rank first in a text or have a low p-value."""
        margin = map_texts(partial(_word_margins, machine), col("word"), "double")
        similar = postings.withColumn("margin", margin).where(
            col("margin") > _SIMILAR_WORD_MARGIN
        )
        top_words = similar.groupBy("doc_id").agg(
            F.max(struct("margin", "word"))["word"].alias("word")
        )
        return {*top_words.toArrow()["word"].to_pylist(), *candidates.likely(machine)}

    return _train_kernel_machine(seeds, mine_positives, mine_negatives, landmarks)


def _compute_text_weights(bags: DataFrame, postings: DataFrame) -> pa.Table:
    """Return the ``weight`` of each text with candidate words, and ``only_suspect`` if it has just one.

    Near duplicates, which share most of their words or candidates, are downweighted to count as a
    single text.
    """
    num_candidates = F.count("word")
    middle_index = floor((num_candidates - _SHARED_BY_CHANCE) / 2).cast("int")
    summaries = postings.groupBy("doc_id").agg(
        coalesce(get(sort_array(collect_list("texts")), middle_index), lit(1)).alias(
            "sharing"
        ),
        when(num_candidates == 1, F.min("word")).alias("only_suspect"),
    )
    sketch = map_texts(_minhash_sketches, array_join("words", " "), "binary").alias(
        "sketch"
    )
    texts = bags.select("doc_id", sketch).join(summaries, "doc_id").toArrow()
    duplicate_counts = np.maximum(
        texts["sharing"].to_numpy(), _count_near_duplicates(texts["sketch"])
    )
    return texts.select(["doc_id", "only_suspect"]).append_column(
        "weight", pa.array(1 / duplicate_counts)
    )


def _collect_top_words(vocabulary: DataFrame, rank: Column, count: int) -> pa.Table:
    return vocabulary.orderBy(rank.desc(), xxhash64("word")).limit(count).toArrow()


@dataclass(frozen=True)
class _CandidateWords:
    """Words that are rare outside toxic texts, with occurrences as (``word``, ``text``) index pairs.

    ``weights`` holds the weight of each text. ``luck`` holds each word's p-value: the probability
    that a clean word would occur in that many toxic texts and no others.
    """

    words: np.ndarray
    luck: np.ndarray
    word: np.ndarray
    text: np.ndarray
    weights: np.ndarray

    @classmethod
    def with_evidence(
        cls, postings: DataFrame, texts: pa.Table, toxic_rate: float
    ) -> Self:
        """Collect the words with enough duplicate-adjusted support for ``seeds`` or ``likely``."""
        weights = postings.sparkSession.createDataFrame(
            texts.select(["doc_id", "weight"])
        )
        table = (
            postings.join(broadcast(weights), "doc_id")
            .groupBy("word")
            .agg(
                F.round(F.sum("weight"), 6).alias("support"),
                sort_array(collect_list("doc_id")).alias("holders"),
            )
            .withColumns(
                {"luck": F.pow(toxic_rate, "support"), "tie": xxhash64("word")}
            )
            .where((col("support") > _MIN_GAIN) | (col("luck") < _LIKELY_LUCK))
            .toArrow()
            .sort_by([("support", "descending"), ("tie", "ascending")])
        )
        doc_ids = table["holders"].combine_chunks()
        text_indices = pc.index_in(doc_ids.flatten(), texts["doc_id"]).to_numpy()
        words = table["word"].to_numpy()
        p_values = table["luck"].to_numpy()
        word_indices = doc_ids.value_parent_indices().to_numpy()
        return cls(
            words, p_values, word_indices, text_indices, texts["weight"].to_numpy()
        )

    def seeds(self) -> np.ndarray:
        """Return the highly significant words, plus a greedy set cover of the remaining texts."""
        is_selected = self.luck < _CERTAIN_LUCK
        residuals = self.weights * 0.25 ** np.bincount(
            self.text, is_selected[self.word], len(self.weights)
        )
        while True:
            gains = np.where(
                is_selected, 0, np.bincount(self.word, residuals[self.text])
            )
            if gains.max(initial=0) <= _MIN_GAIN:
                return self.words[is_selected]
            best = gains.argmax()
            is_selected[best] = True
            residuals[self.text[self.word == best]] /= 4

    def likely(self, machine: KernelMachine) -> np.ndarray:
        """Return the statistically significant words that resemble a toxic word."""
        words = self.words[self.luck < _LIKELY_LUCK]
        return words[
            machine.margins(pa.array(words, pa.string())) > _SIMILAR_WORD_MARGIN
        ]


def _train_kernel_machine(
    seeds: set[str],
    mine_positives: Callable[[KernelMachine], set[str]],
    mine_negatives: Callable[[KernelMachine | None], list[str]],
    landmarks: int,
) -> KernelMachine:
    """Alternate between fitting the model and mining new positives and hard negatives."""
    toxic_words, clean_words, machine = sorted(seeds), mine_negatives(None), None
    for _ in range(_FITS):
        if machine:
            toxic_words = sorted({*toxic_words, *mine_positives(machine)})
            pool = pa.array(
                sorted({*clean_words, *mine_negatives(machine)}), pa.string()
            )
            clean_words = pool.take(
                np.argsort(-machine.margins(pool), kind="stable")
            ).to_pylist()
        toxic_landmarks = _group_landmarks(toxic_words, machine, landmarks // 2)
        groups = toxic_words, _obfuscated_variants(toxic_words), ["", *clean_words]
        sizes = list(map(len, groups))
        machine = KernelMachine.fit(
            [word for group in groups for word in group],
            signs=np.repeat([1, 1, -1], sizes),
            costs=np.repeat([_WORD_COST, _DISGUISE_COST, _WORD_COST], sizes),
            landmarks=[
                *toxic_landmarks,
                *([word] for word in clean_words[: landmarks - len(toxic_landmarks)]),
            ],
        )
    return machine


def _group_landmarks(
    toxic_words: list[str], machine: KernelMachine | None, count: int
) -> list[np.ndarray]:
    """Split the toxic words into at most ``count`` groups of words that need similar weights."""
    words = np.array(toxic_words, object)
    if machine:
        weights = dict(zip(machine.landmarks, machine.weights))
        target_weights = [
            weights.get(word, 0) for word in toxic_words
        ] - machine.margins(pa.array(toxic_words))
        words = words[np.argsort(target_weights, kind="stable")]
    return np.array_split(words, min(len(words), count))


def _minhash_sketches(texts: pa.Array) -> pa.Array:
    """Compute a MinHash sketch of each text's words, for estimating Jaccard similarity."""
    words = split_words(texts)
    hashes = words.hashes()[0]
    has_words = words.counts > 0
    starts = arrays.counts_to_offsets(words.counts)[:-1][has_words]
    sketches = np.zeros((len(texts), _SKETCH_HASHES), np.uint16)
    for lane in sketches.T:
        hashes = mix64(hashes + GOLDEN_GAMMA)
        lane[has_words] = np.minimum.reduceat(hashes, starts)
    return arrays.to_binary(sketches, _SKETCH_HASHES * np.arange(len(texts) + 1))


def _count_near_duplicates(sketches: pa.ChunkedArray) -> np.ndarray:
    """Count each text's near duplicates by MinHash similarity, including the text itself."""
    lanes = (
        arrays.from_binary(sketches, np.uint16)[0].reshape(-1, _SKETCH_HASHES).T.copy()
    )
    match_counts = ((lanes == sketch[:, None]).sum(0, np.uint8) for sketch in lanes.T)
    return np.array(
        [(row >= _COPY_OVERLAP * _SKETCH_HASHES).sum() for row in match_counts]
    )


def _obfuscated_variants(toxic_words: list[str]) -> list[str]:
    """Generate variants with one inserted character, so the margin tolerates such obfuscation."""
    rng = random.Random(0)
    letters = "".join(toxic_words)
    insertion_points = (
        (word, pos) for word in toxic_words for pos in range(1, len(word))
    )
    return [
        word[:pos] + rng.choice(letters) + word[pos:] for word, pos in insertion_points
    ]


def _toxicity_features(documents: DataFrame, machine: KernelMachine) -> Column:
    """Return each text's top-k word scores, scaled from 0 (clearly clean) to 1 (clearly toxic)."""
    cached_margins = memoized(documents.sparkSession, partial(_word_margins, machine))

    def score_top_words(texts: pa.Array) -> pa.Array:
        words, text_indices = _tokenize_words(texts)
        margins = cached_margins(words).to_numpy()
        text_indices = text_indices[margins > -1]
        margins = margins[margins > -1]
        order = np.lexsort((-margins, text_indices))
        order = order[arrays.run_start_mask(text_indices[order], margins[order])]
        text_indices = text_indices[order]
        margins = margins[order]
        ranks = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        features = np.zeros((len(texts), TOP_K_WORDS))
        is_top_k = ranks < TOP_K_WORDS
        features[text_indices[is_top_k], ranks[is_top_k]] = (
            0.5 + margins[is_top_k] / 1.5
        ).clip(0, 1)
        return arrays.to_lists(
            features.ravel(), TOP_K_WORDS * np.arange(len(texts) + 1)
        )

    return map_texts(score_top_words, valid_text(), "array<double>")


def _word_margins(machine: KernelMachine, words: pa.Array) -> pa.Array:
    return pa.array(machine.margins(_normalize_words(words)))


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and remove non-alphanumeric characters."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pN]+", ""
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens and their text indices. Letters that are s p a c e d out form one token."""
    words = split_words(texts)
    content, offsets = arrays.from_binary(words.array())
    is_single_byte = np.diff(offsets) == 1
    text_offsets = offsets[arrays.counts_to_offsets(words.counts)]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets[1:-1][~(is_single_byte[:-1] & is_single_byte[1:])]] = (
        is_boundary[text_offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    split_counts = (np.diff(boundaries) - 1) // _PIECE_BYTES
    if split_counts.any():
        split_offsets = np.repeat(
            boundaries[:-1], split_counts
        ) + _PIECE_BYTES * arrays.concat_ranges(1, split_counts)
        character_starts = np.flatnonzero(content & 0xC0 != 0x80)
        is_boundary[
            character_starts[
                np.searchsorted(character_starts, split_offsets, "right") - 1
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
    text_indices = arrays.parent_indices(
        np.diff(np.searchsorted(boundaries, text_offsets))
    )
    return arrays.to_binary(content, boundaries), text_indices


def _distinct_words(texts: pa.Array) -> pa.Array:
    words, text_indices = _tokenize_words(texts)
    encoded = words.dictionary_encode()
    normalized = _normalize_words(encoded.dictionary).dictionary_encode()
    pairs = np.sort(
        text_indices << 32 | normalized.indices.take(encoded.indices).to_numpy()
    )
    pairs = pairs[arrays.run_start_mask(pairs)]
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return arrays.to_lists(normalized.dictionary.take(pairs & 0xFFFFFFFF), offsets)
