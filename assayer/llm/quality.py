"""A k-nearest-neighbour quality classifier over a latent semantic analysis (LSA) space.

A text's terms are its hashed words plus three language-independent feature families: character
class trigrams, word lengths, and repetition rates of words and bigrams. Term weights and the latent
space are fitted on all documents; only the labelled reference set is a bounded sample.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, isnotnull, xxhash64

from assayer.llm.arrays import (
    run_start_mask,
    from_list_array,
    mixed,
    parent_indices,
    find_runs,
    to_list_array,
)
from assayer.llm.corpus import restore_original_columns, nest_original_columns
from assayer.llm.text import text_slices, to_utf8_buffer, word_bounds, word_hashes

# Character classes by byte. Unlisted bytes, such as lower-case letters and non-ASCII, are class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ],
    np.uint16,
)
_N_WORD_TERMS = 256
_N_LENGTHS = 16
_N_RECURRENCES = 8
N_TERMS = _N_CHAR_CLASSES**3 + _N_WORD_TERMS + _N_LENGTHS + 2 * _N_RECURRENCES

_ROWS_PER_BATCH = 128
# Weights are cosine similarity to this power, so a few close neighbours outweigh many distant ones.
_WEIGHT_SHARPNESS = 16


@dataclass(frozen=True)
class QualityModel:
    """The term-to-latent-space projection, and the reference set's unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_references: int = 10_000,
    n_dimensions: int = 48,
) -> QualityModel:
    """Fit the latent space on all `documents` and sample references from `labels` (doc_id, quality).

    The reference set is the `max_references` labelled documents with the lowest id hashes. Null ids
    and labels are ignored. For a duplicate id, the labels are averaged and the lexicographically
    greatest text is used.
    """
    projection = _fit_latent_projection(documents, n_dimensions)
    doc_labels = labels.where(isnotnull("quality")).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg("quality").alias("label"))
    doc_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_references
    )

    @arrow_udf("array<double>")
    def latent_vector(texts: pa.Array) -> pa.Array:
        vectors = _project_and_normalize(compute_term_profiles(texts), projection)
        return to_list_array(
            vectors.ravel(), vectors.shape[1] * np.arange(len(texts) + 1)
        )

    references = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "label", latent_vector("text").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = from_list_array(references["vector"])[0].reshape(-1, projection.shape[1])
    return QualityModel(projection, vectors, references["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: QualityModel, n_neighbours: int = 15
) -> DataFrame:
    """Add a `score` column from 0 to 1, computed from each document's full text alone.

    The score is the similarity-weighted mean label of the nearest neighbours by exact cosine
    similarity, including any tied with the last neighbour. A null text or one without words scores
    0, and a text with no similar reference scores 0.5. Each input row produces one output row. An
    existing `score` column is replaced.
    """
    return documents.withColumn(
        "score", _build_score_column(documents, model, n_neighbours)
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    n_neighbours: int = 15,
) -> DataFrame:
    """Return the documents that `score_quality` scores at least `min_score`, columns unchanged."""
    scored = nest_original_columns(
        documents, score=_build_score_column(documents, model, n_neighbours)
    )
    return restore_original_columns(scored.where(col("score") >= min_score))


def _build_score_column(
    documents: DataFrame, model: QualityModel, n_neighbours: int
) -> Column:
    sc = documents.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.projection, model.vectors, model.labels))

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        projection, reference_vectors, labels = broadcast_model.value
        profiles = compute_term_profiles(texts)
        scores = np.full(len(texts), 0.5)
        for start in range(0, len(texts) if len(labels) else 0, _ROWS_PER_BATCH):
            batch_slice = slice(start, start + _ROWS_PER_BATCH)
            similarities = (
                _project_and_normalize(profiles[batch_slice], projection)
                @ reference_vectors.T
            )
            scores[batch_slice] = vote(similarities, labels, n_neighbours)
        return pa.array(np.where(profiles[:, :_N_WORD_TERMS].any(axis=1), scores, 0.0))

    return quality_score("text")


def vote(similarities: np.ndarray, labels: np.ndarray, n_neighbours: int) -> np.ndarray:
    """Return the weighted mean label of the nearest neighbours for each row of similarities."""
    kth = max(0, len(labels) - n_neighbours)
    # The tolerance and the final rounding absorb floating-point differences between batches.
    threshold = np.maximum(
        np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12, 1e-12
    )
    row_idx, neighbour_idx = np.divmod(
        np.flatnonzero(similarities >= threshold), len(labels)
    )
    weights = similarities[row_idx, neighbour_idx] ** _WEIGHT_SHARPNESS
    weight_sums = np.bincount(row_idx, weights, len(similarities))
    label_sums = np.bincount(
        row_idx, weights * labels[neighbour_idx], len(similarities)
    )
    return np.divide(
        label_sums,
        weight_sums,
        out=np.full(len(similarities), 0.5),
        where=weight_sums > 0,
    ).round(9)


def _project_and_normalize(profiles: np.ndarray, projection: np.ndarray) -> np.ndarray:
    vectors = profiles @ projection
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _fit_latent_projection(documents: DataFrame, n_dimensions: int) -> np.ndarray:
    """Return the leading singular vectors of the IDF-weighted term profiles, scaled by IDF.

    Each task accumulates a fixed-size Gram matrix, with an extra row for document frequencies, and
    Spark sums these row by row. All entries are integers, so the summation order does not matter.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_TERMS + 1, N_TERMS))
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                profiles = compute_term_profiles(
                    batch["text"][start : start + 1024]
                ).astype(float)
                sums[:-1] += profiles.T @ profiles
                sums[-1] += np.count_nonzero(profiles, axis=0)
        if sums.any():
            yield _to_matrix_batch(np.arange(len(sums)), sums)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = _sum_matrix_rows(batches)
        nonzero_rows = sums.any(axis=1).nonzero()[0]
        yield _to_matrix_batch(nonzero_rows, sums[nonzero_rows])

    schema = "number bigint, sums array<double>"
    partial_sums = (
        documents.select("text")
        .mapInArrow(compute_partial_gram, schema)
        .repartition("number")
    )
    sums = _sum_matrix_rows(
        partial_sums.mapInArrow(merge_partial_sums, schema).toArrow().to_batches()
    )
    idf = 1 + np.log((1 + documents.count()) / (1 + sums[-1]))
    _, eigenvectors = np.linalg.eigh(sums[:-1] * np.outer(idf, idf))
    return idf[:, None] * eigenvectors[:, ::-1][:, :n_dimensions]


def _to_matrix_batch(row_indices: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    sums = to_list_array(rows.ravel(), N_TERMS * np.arange(len(rows) + 1))
    return pa.record_batch({"number": row_indices, "sums": sums})


def _sum_matrix_rows(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    sums = np.zeros((N_TERMS + 1, N_TERMS))
    for batch in batches:
        rows = from_list_array(batch["sums"])[0].reshape(-1, N_TERMS)
        for row_idx, row in zip(batch["number"].to_pylist(), rows):
            sums[row_idx] += row
    return sums


def compute_term_profiles(texts: pa.Array) -> np.ndarray:
    """Return each text's square-rooted term frequencies, normalised per family, scaled to 0-255."""
    profiles = np.empty((len(texts), N_TERMS), np.uint8)
    for chunk in text_slices(texts):
        frequencies = [
            n / np.maximum(n.sum(axis=1, keepdims=True), 1)
            for n in _count_term_families(texts[chunk])
        ]
        profiles[chunk] = np.rint(255 * np.sqrt(np.hstack(frequencies)))
    return profiles


def _count_term_families(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a count matrix for each term family, with one row per text."""

    def count_terms(
        doc_idx: np.ndarray, term_idx: np.ndarray, n_terms: int, weights=None
    ) -> np.ndarray:
        flat_counts = np.bincount(
            doc_idx * n_terms + term_idx, weights, len(texts) * n_terms
        )
        return flat_counts.reshape(-1, n_terms)

    words, word_offsets = word_hashes(texts)
    n_words = np.diff(word_offsets)
    word_doc_idx = parent_indices(n_words)
    yield count_terms(
        word_doc_idx, (words % np.uint64(_N_WORD_TERMS)).view(np.int64), _N_WORD_TERMS
    )

    data, offsets = to_utf8_buffer(texts)
    starts, ends = word_bounds(data, offsets)
    yield count_terms(
        word_doc_idx, np.minimum(ends - starts, _N_LENGTHS) - 1, _N_LENGTHS
    )

    # Bucket words and bigrams by relative frequency in their text; bucket 0 is for singletons.
    is_same_doc = word_doc_idx[1:] == word_doc_idx[:-1]
    bigrams = (mixed(words[:-1]) + words[1:])[is_same_doc]
    for doc_idx, hashes in (
        (word_doc_idx, words),
        (word_doc_idx[1:][is_same_doc], bigrams),
    ):
        keys = np.sort(doc_idx << 40 | (hashes >> np.uint64(24)).view(np.int64))
        run_starts, counts = find_runs(run_start_mask(keys))
        doc_idx = keys[run_starts] >> 40
        buckets = np.clip(
            np.log2(n_words[doc_idx] / counts).astype(np.int64), 1, _N_RECURRENCES - 1
        )
        yield count_terms(
            doc_idx, np.where(counts > 1, buckets, 0), _N_RECURRENCES, counts
        )

    classes, doc_idx = _CHAR_CLASS_BY_BYTE.take(data), parent_indices(np.diff(offsets))
    trigrams = (
        classes[:-2] * _N_CHAR_CLASSES + classes[1:-1]
    ) * _N_CHAR_CLASSES + classes[2:]
    trigrams[doc_idx[:-2] != doc_idx[2:]] = _N_CHAR_CLASSES**3
    yield count_terms(doc_idx[:-2], trigrams, _N_CHAR_CLASSES**3 + 1)[:, :-1]
