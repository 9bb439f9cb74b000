"""Detect each file's license from its own text, or inherit it from the nearest ancestor directory.

Texts are compared with license templates by the cosine similarity of their TF-IDF vectors. Document
frequencies come from the corpus itself, so its common words get little weight. A short notice would
be diluted by the rest of the file, so each line and paragraph is scored as well as the whole text.
Where none of those match, a sliding window of the template's length is scored within paragraphs.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from parcelweave.functions import arrays
from parcelweave.llm.columns import text_or_empty
from parcelweave.llm.license_templates import PROPRIETARY, TEMPLATES
from parcelweave.llm.sparse import SparseRows
from parcelweave.llm.words import (
    BATCH_BYTES,
    Words,
    map_texts,
    concat_with_spaces,
    split_words,
)
from parcelweave.operators.skew import lookup_join
from parcelweave.sources.scratch import materialize

MIN_COSINE = 0.8
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([._-][^/]*)?$"

# Terms are runs of ASCII alphanumeric or non-ASCII characters, hashed to 20 bits.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_TERM_BITS = 20
_TERMS = 1 << _TERM_BITS
_COUNTS_PER_ROW = 4096
_WINDOW_TERMS_PER_BATCH = 1 << 17


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the ``license`` and its evidence for each row of ``doc_id``, ``path`` and ``text``.

    ``basis`` is ``license_file`` or ``header`` if the license is found anywhere in the file's own
    text, and ``inherited`` if it comes from the nearest directory that has a license file.
    ``evidence_path`` is the matched file and ``cosine`` its similarity score. All four are null if
    no license is found. A license file that matches no template still overrides those in parent
    directories, and propagates ``NOASSERTION``.

    Matches within a text are ranked by matched TF-IDF weight, then by name. License files within a
    directory are ranked by similarity, then by path. Null and empty texts match no license, and a
    null path inherits none. Duplicate rows are preserved, ids are passed through, and other columns
    are ignored. "All rights reserved" within a longer passage counts only if nothing else matches,
    since copyright notices often include it ahead of a license.
    """
    named_templates = sorted(
        (name, text) for name, texts in templates.items() for text in texts
    )
    if not named_templates:
        raise ValueError("at least one template is needed")
    texts = files.select("doc_id", "path", text_or_empty().cast("binary").alias("text"))
    # The broadcast holds one weight per hashed term, regardless of corpus size.
    idf = files.sparkSession.sparkContext.broadcast(compute_idf(texts))
    match = map_texts(
        lambda batch: _find_best_matches(batch, named_templates, idf.value, min_cosine),
        col("text"),
        "license string, cosine double",
    )
    path = regexp_replace(concat(lit("/"), "path"), r"/(\.?/)+", "/")
    scanned = texts.withColumn("match", match).select(
        *("doc_id", "path", "match.*"),
        regexp_replace(path, r"/[^/]*\z", "").alias("folder"),
        coalesce(path.rlike(LICENSE_FILE_PATTERN), lit(False)).alias("is_license_file"),
    )
    return _with_inherited_licenses(materialize(scanned))


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hashed term in binary ``text``.

    Each task computes partial counts, which are then summed by slice of the term range.
    """
    schema = "start long, counts binary"
    partials = texts.select("text").mapInArrow(_count_document_frequencies, schema)
    totals = np.zeros(_TERMS + 1, np.int64)
    for start, counts in (
        partials.groupBy("start").applyInArrow(_add_counts, schema).collect()
    ):
        totals[start : start + _COUNTS_PER_ROW] = np.frombuffer(counts, np.int64)
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1])).astype(np.float32)


def _with_inherited_licenses(scanned: DataFrame) -> DataFrame:
    def build_evidence(basis: Column, name: Column) -> Column:
        fields = name.alias("license"), basis.alias("basis"), "cosine"
        return struct(*fields, col("path").alias("evidence_path"))

    declared = coalesce("license", lit("NOASSERTION"))
    sort_key = struct(-zeroifnull("cosine"), "path", declared)
    folder_licenses = materialize(
        scanned.where("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(
            min_by(build_evidence(lit("inherited"), declared), sort_key).alias(
                "inherited"
            )
        )
    )
    depths = explode(sequence(lit(1), size(split("folder", "/")))).alias("depth")
    ancestors = materialize(
        scanned.select("folder")
        .dropna()
        .distinct()
        .select("folder", depths)
        .withColumn("ancestor", expr("substring_index(folder, '/', depth)"))
    )
    nearest_licenses = materialize(
        lookup_join(ancestors, folder_licenses, ["ancestor"])
        .groupBy("folder")
        .agg(max_by("inherited", "depth").alias("inherited"))
    )
    resolved_license = (
        when(col("is_license_file"), build_evidence(lit("license_file"), declared))
        .when(col("license").isNotNull(), build_evidence(lit("header"), col("license")))
        .otherwise(col("inherited"))
    )
    joined = lookup_join(scanned, nearest_licenses, ["folder"], "left")
    return joined.withColumn("verdict", resolved_license).select(
        "doc_id", "path", "verdict.*"
    )


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = split_words(texts, _TERM_BYTES)
    return words, (words.hashes()[0] >> 64 - _TERM_BITS).view(np.int64)


def _passage_term_frequencies(
    passage_ids: np.ndarray, terms: np.ndarray, n_passages: int
) -> SparseRows:
    """Count term frequencies per passage, given the passage index of each term occurrence."""
    keys = np.sort(passage_ids << _TERM_BITS | terms)
    starts = np.flatnonzero(arrays.run_start_mask(keys))
    counts = np.diff(starts, append=len(keys))
    return SparseRows(
        n_passages, keys[starts] >> _TERM_BITS, keys[starts] & _TERMS - 1, counts
    )


def _document_term_frequencies(texts: pa.Array) -> SparseRows:
    words, terms = _terms(texts)
    return _passage_term_frequencies(
        arrays.parent_indices(words.counts), terms, len(texts)
    )


def _apply_tf_idf(frequencies: SparseRows, idf: np.ndarray) -> SparseRows:
    return frequencies._replace(
        value=(1 + np.log(frequencies.value)) * idf[frequencies.column]
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each term. The last element is the total document count."""
    counts = np.zeros(_TERMS + 1, np.int64)
    for batch in batches:
        counts[-1] += batch.num_rows
        for chunk in arrays.batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            np.add.at(
                counts, _document_term_frequencies(batch["text"][chunk]).column, 1
            )
    starts = np.arange(0, len(counts), _COUNTS_PER_ROW)
    slices = {
        "start": starts,
        "counts": arrays.to_binary(counts, np.append(starts, len(counts))),
    }
    yield pa.record_batch(slices).filter(np.add.reduceat(counts, starts) > 0)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += (
            arrays.from_binary(batch["counts"], np.int64)[0]
            .reshape(len(batch), -1)
            .sum(0)
        )
    yield pa.record_batch({"start": batch["start"][:1], "counts": [total.tobytes()]})


def _passage_start_masks(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Return masks for the first term of each line, each paragraph and each text.

    A paragraph ends at a line without terms, and at a transition between comment and non-comment
    lines.
    """
    content, offsets = concat_with_spaces(texts)
    line_starts = np.sort(
        np.append(offsets[:-1], np.flatnonzero(content == ord("\n")) + 1)
    )
    line_ids = np.searchsorted(line_starts, words.starts, "right") - 1
    prefixes = content.take(line_starts[:, None] + np.arange(2), mode="clip")
    is_comment = np.isin(prefixes, list(b"#/*;%-")).any(axis=1)
    new_text = arrays.run_start_mask(arrays.parent_indices(words.counts))
    new_paragraph = (
        new_text
        | (np.diff(line_ids, prepend=0) > 1)
        | arrays.run_start_mask(is_comment[line_ids])
    )
    return [arrays.run_start_mask(line_ids), new_paragraph, new_text]


def _find_candidate_windows(
    terms: np.ndarray,
    positions: np.ndarray,
    boundaries: np.ndarray,
    templates: SparseRows,
    widths: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and sizes of windows whose terms at ``positions`` could match a template.

    A window has the template's width, or spans two adjacent ``boundaries`` if that is shorter.
    Its cosine similarity is bounded by the norm of the template restricted to the window's terms.
    """
    vocabulary, columns = np.unique(templates.column, return_inverse=True)
    squared_weights = np.zeros((templates.height, len(vocabulary)))
    squared_weights[templates.row, columns] = templates.value**2
    vocab_ids = np.searchsorted(vocabulary, terms[positions])
    threshold = min_cosine**2 - 1e-5
    for weights, width in zip(squared_weights, widths):
        is_hit = (weights > 0)[vocab_ids]
        hits = positions[is_hit]
        sums = np.append(0, weights[vocab_ids[is_hit]].cumsum())
        # Enumerate each window once, by its first matching term.
        first_hits = np.flatnonzero(
            sums[np.searchsorted(hits, hits + width)] - sums[:-1] >= threshold
        )
        hit_pos = hits[first_hits]
        prev_pos = np.append(-1, hits)[first_hits]
        end_idx = np.searchsorted(boundaries, hit_pos, "right")
        sizes = np.minimum(width, boundaries[end_idx] - boundaries[end_idx - 1])
        min_starts = np.maximum.reduce(
            [prev_pos + 1, hit_pos - sizes + 1, boundaries[end_idx - 1]]
        )
        counts = (
            np.minimum(hit_pos, boundaries[end_idx] - sizes) + 1 - min_starts
        ).clip(0)
        starts = arrays.concat_ranges(min_starts, counts)
        sizes = np.repeat(sizes, counts)
        overlap = (
            sums[np.searchsorted(hits, starts + sizes)]
            - sums[np.searchsorted(hits, starts)]
        )
        starts = starts[overlap >= threshold]
        sizes = sizes[overlap >= threshold]
        for chunk in arrays.batch_slices(sizes, _WINDOW_TERMS_PER_BATCH):
            yield starts[chunk], sizes[chunk]


def _find_best_matches(
    texts: pa.Array,
    named_templates: list[tuple[str, str]],
    idf: np.ndarray,
    min_cosine: float,
) -> pa.Array:
    names, template_texts = (pa.array(column) for column in zip(*named_templates))
    templates = _apply_tf_idf(_document_term_frequencies(template_texts), idf)
    weights, templates = templates.norms(), templates.normalized()
    in_templates = np.zeros(_TERMS, bool)
    in_templates[templates.column] = True

    def matches(frequencies: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, best template and cosine similarity of each matching passage."""
        passages = _apply_tf_idf(frequencies, idf)
        passages = passages.normalized().where(in_templates[passages.column])
        # Cosine similarity is bounded by the norm of the passage restricted to template terms.
        is_candidate = passages.norms() >= min_cosine
        passages = passages.where(is_candidate[passages.row])
        passages = passages._replace(
            height=is_candidate.sum(), row=is_candidate.cumsum()[passages.row] - 1
        )
        cosines = passages.dot(templates).round(6)
        is_similar = cosines.max(axis=1) >= min_cosine
        return (
            np.flatnonzero(is_candidate)[is_similar],
            cosines[is_similar].argmax(1),
            cosines[is_similar].max(1),
        )

    words, terms = _terms(texts)
    term_text_ids = arrays.parent_indices(words.counts)
    start_masks = _passage_start_masks(texts, words)
    results = []
    is_matched = np.zeros(len(terms), bool)
    for is_start in start_masks:
        starts = np.flatnonzero(is_start)
        rows, *match = matches(
            _passage_term_frequencies(is_start.cumsum() - 1, terms, len(starts))
        )
        results.append((term_text_ids[starts[rows]], *match))
        is_matched[
            arrays.concat_ranges(starts[rows], np.diff(starts, append=len(terms))[rows])
        ] = True
    n_passage_matches = sum(len(text_ids) for text_ids, *_ in results)

    boundaries = np.append(
        np.flatnonzero(start_masks[1] | arrays.run_start_mask(is_matched)), len(terms)
    )
    positions = np.flatnonzero(in_templates[terms] & ~is_matched)
    widths = _terms(template_texts)[0].counts
    for starts, sizes in _find_candidate_windows(
        terms, positions, boundaries, templates, widths, min_cosine
    ):
        window_terms = terms[arrays.concat_ranges(starts, sizes)]
        rows, *match = matches(
            _passage_term_frequencies(
                arrays.parent_indices(sizes), window_terms, len(sizes)
            )
        )
        results.append((term_text_ids[starts[rows]], *match))

    text_ids, template_ids, cosines = map(np.concatenate, zip(*results))
    is_proprietary = np.array([name == PROPRIETARY for name, _ in named_templates])
    is_fallback = is_proprietary[template_ids] & (
        np.arange(len(text_ids)) >= n_passage_matches
    )
    order = np.lexsort(
        (template_ids, -cosines * weights[template_ids], is_fallback, text_ids)
    )
    best = order[arrays.run_start_mask(text_ids[order])]
    positions = pc.index_in(np.arange(len(texts)), value_set=pa.array(text_ids[best]))
    matches = {"license": names.take(template_ids[best]), "cosine": cosines[best]}
    return pa.record_batch(matches).take(positions).to_struct_array()
