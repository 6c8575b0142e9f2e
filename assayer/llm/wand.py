"""Inverted index shard with exact top-k search using block-max WAND.

A pivot is a document whose upper bound (the sum of its block maxima over the query's posting lists)
reaches the current k-th best score. Only pivots are scored; all other documents are skipped (Ding
and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). Vectorized array
operations replace cursors, so pivots are found and scored for many queries at once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from assayer.llm.arrays import (
    run_start_mask,
    list_sums,
    offsets_of,
    parent_indices,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from assayer.llm.block_maxima import BlockMaxima

# A posting list is long if it covers at least 1 / _LONG_LIST_THRESHOLD of the shard's documents and
# fits within the gain table's list and size limits. In a short list each posting is its own block.
_LONG_LIST_THRESHOLD = 64
_TABLE_LISTS = 4096
_MAX_GAIN_TABLE_SIZE = 20 << 20
# Approximate cost of reading one posting, measured in block-max additions.
_POSTING_COST = 700
# Element budgets for a query batch and for a slice that should fit in the CPU cache.
_BATCH = 1 << 23
_SLICE = 1 << 17
# Gains (per-term score contributions) are quantized to this step so sums are exact in any order.
_SCORE_RESOLUTION = 2.0**-24
# A posting is a float32 gain cast to float64, with the document index packed in the unused low bits.
_DOCUMENT_MASK = (1 << 29) - 1
# Posting lists are zero-padded to lines of this many postings and copied one line at a time.
_LINE = 8


@dataclass(frozen=True)
class Bm25:
    """Okapi BM25 parameters, using the always-positive IDF variant."""

    k1: float = 1.2
    b: float = 0.75

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term."""
        return np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def gains(
        self, weights: np.ndarray, term_freqs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's score contribution. Document lengths are relative to the mean."""
        saturation = self.k1 * (1 - self.b + self.b * lengths)
        gains = weights * term_freqs * (self.k1 + 1) / (term_freqs + saturation)
        return (np.ceil(gains / _SCORE_RESOLUTION) * _SCORE_RESOLUTION).astype(
            np.float32
        )


class Shard(NamedTuple):
    """Documents in descending length order, and sorted terms with their posting lists and sizes."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    n_postings: np.ndarray
    documents: np.ndarray
    counts: np.ndarray


class Queries(NamedTuple):
    """A weighted vocabulary, and each query's distinct terms as indices into it."""

    vocabulary: np.ndarray
    weights: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray


class Hits(NamedTuple):
    """Search results as parallel arrays of query index, document ID and score."""

    queries: np.ndarray
    doc_ids: np.ndarray
    scores: np.ndarray


_EMPTY_HITS = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


class _QueryBatch(NamedTuple):
    """The posting lists a query batch reads and skips, with upper bounds for the skipped lists."""

    first_lines: np.ndarray
    n_lines: np.ndarray
    read_offsets: np.ndarray
    skipped: np.ndarray
    skipped_offsets: np.ndarray
    block_bounds: np.ndarray


def build_shard(
    doc_ids: np.ndarray, terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> Shard:
    """Build an inverted index from each document's distinct terms and term counts.

    Documents of similar length have similar scores, so sorting by length tightens the block maxima.
    """
    lengths = list_sums(counts, offsets)
    order = np.argsort(-lengths, kind="stable")
    doc_ranks = np.argsort(order).astype(np.int32)
    term_order = terms.argsort()
    terms = terms[term_order]
    run_starts, n_postings = find_runs(run_start_mask(terms))
    entries = parent_indices(n_postings) << 32
    entries |= doc_ranks.repeat(np.diff(offsets))[term_order]
    posting_order = entries.argsort(kind="stable")
    documents = entries.astype(np.int32)[posting_order]
    counts = counts[term_order][posting_order]
    return Shard(
        doc_ids[order], lengths[order], terms[run_starts], n_postings, documents, counts
    )


class Searcher:
    """Search one shard for a set of queries, scoring with corpus-wide statistics.

    Internally, scores are integers in units of `_SCORE_RESOLUTION`. `n_scored` counts the pivots
    scored so far, and `n_read` counts the postings read to find them.
    """

    def __init__(
        self, shard: Shard, queries: Queries, bm25: Bm25, mean_length: float
    ) -> None:
        self._queries = queries
        self.n_scored = self.n_read = 0
        n_documents = len(shard.doc_ids)
        relative_lengths = shard.lengths / mean_length
        _, vocab_ids, list_ids = np.intersect1d(
            queries.vocabulary, shard.terms, True, True
        )
        longest_first = np.argsort(-shard.n_postings[list_ids], kind="stable")
        vocab_ids, list_ids = vocab_ids[longest_first], list_ids[longest_first]
        self._list_of = np.full(len(queries.vocabulary), -1, np.int32)
        self._list_of[vocab_ids] = np.arange(len(vocab_ids))
        self._sizes = sizes = shard.n_postings[list_ids].astype(np.int64)
        starts = offsets_of(shard.n_postings)[list_ids]

        def score_postings(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
            entries = concat_ranges(starts[chunk], sizes[chunk])
            documents = shard.documents[entries].astype(np.int64)
            weights = queries.weights[vocab_ids[chunk]].repeat(sizes[chunk])
            gains = bm25.gains(
                weights, shard.counts[entries], relative_lengths[documents]
            )
            return documents, gains / _SCORE_RESOLUTION

        max_long_lists = min(_TABLE_LISTS, _MAX_GAIN_TABLE_SIZE // n_documents)
        n_long = np.count_nonzero(
            sizes[:max_long_lists] * _LONG_LIST_THRESHOLD >= n_documents
        )
        documents, gains = score_postings(slice(n_long))
        self._maxima = BlockMaxima(sizes[:n_long], documents, gains, n_documents)
        self._doc_ids, doc_ranks = (
            shard.doc_ids[self._maxima.order],
            self._maxima.order.argsort(),
        )
        self._long_gains = np.zeros((n_documents, n_long), np.float32)
        self._long_gains[doc_ranks[documents], parent_indices(sizes[:n_long])] = gains

        self._n_lines = -(-sizes // _LINE)
        self._first_lines = offsets_of(self._n_lines)
        self._lines = np.zeros((self._first_lines[-1], _LINE), np.int64)
        for chunk in slices_by_weight(sizes, _SLICE):
            documents, gains = score_postings(chunk)
            entries = concat_ranges(self._first_lines[chunk] * _LINE, sizes[chunk])
            self._lines.ravel()[entries] = (
                gains.astype(float).view(np.int64) | doc_ranks[documents]
            )

    def results(
        self, k: int, min_scores: Iterable[float]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return an iterator over the document IDs and scores of each query's `hits`."""
        query_ids, doc_ids, scores = self.hits(k, np.fromiter(min_scores, float))
        offsets = query_ids.searchsorted(np.arange(len(self._queries.offsets))).tolist()
        return (
            (doc_ids[start:end], scores[start:end]) for start, end in pairwise(offsets)
        )

    def hits(self, k: int, min_scores: np.ndarray) -> Hits:
        """Return each query's top k documents matching any term, by query and descending score.

        `min_scores` holds, per query, a score that k documents in other shards are known to reach.
        """
        thresholds = np.maximum(min_scores / _SCORE_RESOLUTION, 1)
        batch_hits = [_EMPTY_HITS]
        offsets = self._queries.offsets
        memory_costs = (
            8 * np.diff(offsets) + len(self._maxima.sizes) + self._long_gains.shape[1]
        )
        for chunk in slices_by_weight(memory_costs, _BATCH):
            batch = self._batch(offsets[chunk.start : chunk.stop + 1])
            query_ids, doc_ids, scores = self._search(batch, k, thresholds[chunk])
            batch_hits.append(
                Hits(chunk.start + query_ids, doc_ids, scores * _SCORE_RESOLUTION)
            )
        return Hits(*map(np.concatenate, zip(*batch_hits)))

    def _batch(self, offsets: np.ndarray) -> _QueryBatch:
        """Plan a batch, skipping long lists that are queried so often that reading costs more."""
        list_ids = self._list_of[self._queries.terms[offsets[0] : offsets[-1]]].astype(
            np.int64
        )
        matched = (list_ids >= 0).nonzero()[0]
        list_ids = list_ids[matched]
        offsets = matched.searchsorted(offsets - offsets[0])
        n_queries = len(offsets) - 1
        n_long = self._long_gains.shape[1]
        clipped_ids = np.minimum(list_ids, n_long)
        n_postings = (
            np.bincount(clipped_ids, minlength=n_long)[:n_long] * self._sizes[:n_long]
        )
        skip_mask = n_postings * _POSTING_COST >= n_queries * len(self._maxima.sizes)
        is_skipped = np.append(skip_mask, False)[clipped_ids]
        read_lists = list_ids[(~is_skipped).nonzero()]
        skipped = is_skipped.nonzero()[0]
        skipped, skipped_offsets = list_ids[skipped], skipped.searchsorted(offsets)
        query_matrix = np.zeros((n_queries, np.count_nonzero(skip_mask)), np.float32)
        query_matrix[
            parent_indices(np.diff(skipped_offsets)), (skip_mask.cumsum() - 1)[skipped]
        ] = 1
        read_plan = (
            self._first_lines[read_lists],
            self._n_lines[read_lists],
            offsets - skipped_offsets,
        )
        return _QueryBatch(
            *read_plan,
            skipped,
            skipped_offsets,
            self._maxima.summed(query_matrix, skip_mask)
        )

    def _search(self, batch: _QueryBatch, k: int, thresholds: np.ndarray) -> Hits:
        """Buffer pivots and score them in bulk, raising thresholds first if there are too many."""
        n_documents = len(self._doc_ids)
        n_postings = list_sums(batch.n_lines, batch.read_offsets) * _LINE
        top_hits, pending, n_pending = [], [], 0
        for chunk in slices_by_weight(n_postings + n_documents, _SLICE):
            bounds = self._bounds(batch, chunk, n_postings[chunk])
            pivots = np.flatnonzero(bounds >= thresholds[chunk, None])
            if len(pivots) > 8 * k * len(bounds):
                kth_scores = self._reached(batch, chunk, bounds, k)
                thresholds[chunk] = np.maximum(thresholds[chunk], kth_scores)
                pivots = np.flatnonzero(bounds >= thresholds[chunk, None])
            pending.append((pivots + chunk.start * n_documents, bounds.ravel()[pivots]))
            n_pending += len(pivots)
            if n_pending >= _SLICE or chunk.stop == len(n_postings):
                flat_indices, pivot_bounds = map(np.concatenate, zip(*pending))
                query_ids, documents = np.divmod(flat_indices, n_documents)
                scores = self._scores(batch, query_ids, documents, pivot_bounds)
                is_hit = scores >= thresholds[query_ids]
                hits = Hits(
                    query_ids[is_hit], self._doc_ids[documents[is_hit]], scores[is_hit]
                )
                top_hits.append(_top_k(hits, k))
                pending, n_pending = [], 0
        return Hits(*map(np.concatenate, zip(*top_hits)))

    def _bounds(
        self, batch: _QueryBatch, chunk: slice, n_postings: np.ndarray
    ) -> np.ndarray:
        """Return each document's score upper bound for each query in the chunk."""
        to_read = slice(batch.read_offsets[chunk.start], batch.read_offsets[chunk.stop])
        postings = self._lines.take(
            concat_ranges(batch.first_lines[to_read], batch.n_lines[to_read]), 0
        ).ravel()
        flat_indices = postings & _DOCUMENT_MASK
        postings ^= flat_indices
        flat_indices += (np.arange(len(n_postings)) * len(self._doc_ids)).repeat(
            n_postings
        )
        bounds = self._maxima.spread(batch.block_bounds[chunk])
        np.add.at(bounds.ravel(), flat_indices, postings.view(float))
        self.n_read += len(postings)
        return bounds

    def _reached(
        self, batch: _QueryBatch, chunk: slice, bounds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return, per query in the chunk, the k-th best score among its top 2k candidates."""
        neighbour_share = batch.block_bounds[chunk] * (
            1 - 1 / self._maxima.sizes
        ).astype(np.float32)
        negated_estimates = self._maxima.spread(neighbour_share) - bounds
        documents = negated_estimates.argpartition(2 * k, axis=1)[:, : 2 * k].ravel()
        rows = np.arange(len(bounds)).repeat(2 * k)
        scores = self._scores(
            batch, chunk.start + rows, documents, bounds[rows, documents]
        )
        return np.sort(scores.reshape(-1, 2 * k))[:, -k]

    def _scores(
        self,
        batch: _QueryBatch,
        query_ids: np.ndarray,
        documents: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Compute exact scores from bounds by replacing block maxima with each document's gains."""
        self.n_scored += len(documents)
        scores = (
            bounds - batch.block_bounds[query_ids, self._maxima.block_of[documents]]
        )
        starts = batch.skipped_offsets[query_ids]
        n_lists = np.diff(batch.skipped_offsets)[query_ids]
        for chunk in slices_by_weight(n_lists, _SLICE):
            flat_indices = batch.skipped[concat_ranges(starts[chunk], n_lists[chunk])]
            flat_indices += (documents[chunk] * self._long_gains.shape[1]).repeat(
                n_lists[chunk]
            )
            gains = self._long_gains.ravel()[flat_indices].astype(float)
            scores[chunk] += list_sums(gains, offsets_of(n_lists[chunk]))
        return scores


def _top_k(hits: Hits, k: int) -> Hits:
    """Return the top k hits per query, sorted by query, descending score and document ID."""
    order = np.lexsort((hits.doc_ids, -hits.scores, hits.queries))
    top_indices = order[concat_ranges(0, np.bincount(hits.queries)) < k]
    return Hits(*(column[top_indices] for column in hits))
