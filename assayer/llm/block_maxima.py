"""Block-max upper bounds on the score contributions of long posting lists, for query batches."""

import numpy as np

from assayer.llm.arrays import concat_ranges

# Cap on a block's total score for an average query, relative to the 99th-percentile document.
_BLOCK_LOAD = 1.05
_DOCUMENTS_PER_BLOCK = 8
# A float32's 24-bit significand holds two integers below this, one on each side of the point.
_QUANTIZATION_LEVELS = 1 << 12
# Quantization would be too coarse for a block that appears in more posting lists than this.
_MAX_QUANTIZED = 500
_SLICE_ROWS = 32


class BlockMaxima:
    """The maximum score contribution of each posting list in each block of consecutive documents.

    Documents with a high expected score get their own block, while low-scoring documents share one.
    A single matrix multiplication sums the maxima for a batch of queries. For most blocks the
    maxima are quantized (rounding up) so that two blocks can be packed into one matrix column.

    `sizes` holds the number of documents per block. `order` lists the first document of every
    block, then the second, and so on; `block_of` holds the corresponding block indices.
    """

    def __init__(
        self,
        n_postings: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        n_documents: int,
    ) -> None:
        doc_scores = np.bincount(
            documents, impacts * n_postings.repeat(n_postings), n_documents
        )
        sizes = _compute_block_sizes(doc_scores)
        block_of = sizes.argsort(kind="stable").argsort().repeat(sizes)
        positions = concat_ranges(0, sizes)
        self.order = np.lexsort((block_of, positions))
        self.sizes, self.block_of = np.sort(sizes), block_of[self.order]
        self._n_at_place = np.bincount(positions).tolist()

        maxima = np.zeros((len(n_postings), len(sizes)), np.float32)
        flat_indices = np.arange(0, maxima.size, len(sizes)).repeat(n_postings)
        flat_indices += block_of[documents]
        np.maximum.at(maxima.ravel(), flat_indices, impacts)
        self._pack(maxima)

    def _pack(self, maxima: np.ndarray) -> None:
        """Pack trailing blocks in pairs. Each block's levels sum to below `_QUANTIZATION_LEVELS`."""
        n_lists, n_blocks = maxima.shape
        n_nonzero = np.count_nonzero(maxima, axis=0)
        last_unpackable = (
            (n_nonzero > _QUANTIZATION_LEVELS // 2).nonzero()[0].max(initial=-1)
        )
        n_pairs = (
            n_blocks
            - max(np.count_nonzero(n_nonzero > _MAX_QUANTIZED), last_unpackable + 1)
        ) // 2
        self._n_alone = n_blocks - 2 * n_pairs
        levels = maxima[:, self._n_alone :]
        n_quantized = n_nonzero[self._n_alone :]
        scales = (
            (levels.sum(0, dtype=float) + 1) / (_QUANTIZATION_LEVELS - 2 - n_quantized)
        ).astype(np.float32)
        levels /= scales
        np.ceil(levels, out=levels)
        self._columns = maxima[:, : n_blocks - n_pairs].copy()
        self._columns[:, self._n_alone :] += levels[:, n_pairs:] / _QUANTIZATION_LEVELS
        scales[n_pairs:] *= _QUANTIZATION_LEVELS
        # Compensate for the worst-case rounding error of float32 sums and products.
        safety_factor = 1 + (n_lists + 8) * 2.0**-22
        self._units = (np.r_[np.ones(self._n_alone), scales] * safety_factor).astype(
            np.float32
        )

    def summed(self, query_matrix: np.ndarray, list_indices: np.ndarray) -> np.ndarray:
        """Return an integer-valued upper bound on the summed list maxima per query and block.

        `query_matrix` has one row per query, with a 1 for each list in `list_indices` that it uses.
        """
        n_columns = self._columns.shape[1]
        sums = np.empty((len(query_matrix), len(self.sizes)), np.float32)
        np.matmul(query_matrix, self._columns[list_indices], out=sums[:, :n_columns])
        for start in range(0, len(sums), _SLICE_ROWS):
            rows = sums[start : start + _SLICE_ROWS]
            packed = rows[:, self._n_alone : n_columns]
            rows[:, n_columns:] = packed - np.floor(packed)
            rows *= self._units
            np.ceil(rows, out=rows)
        return sums

    def spread(self, by_block: np.ndarray) -> np.ndarray:
        """Expand rows of per-block values to float64 rows of per-document values, in `order`."""
        by_document = np.empty((len(by_block), len(self.order)))
        return np.concatenate(
            [by_block[:, -n:] for n in self._n_at_place], 1, by_document
        )


def _compute_block_sizes(doc_scores: np.ndarray) -> np.ndarray:
    """Greedily fill blocks, given each document's relative score for an average query."""
    capacity = float(_BLOCK_LOAD * np.quantile(doc_scores, 0.99))
    sizes, block_score = [], 0.0
    for score in doc_scores.tolist():
        if (
            not sizes
            or sizes[-1] == _DOCUMENTS_PER_BLOCK
            or block_score + score > capacity
        ):
            sizes.append(0)
            block_score = 0.0
        sizes[-1] += 1
        block_score += score
    return np.array(sizes)
