"""Word tokenisation and shingling for Arrow text columns, operating on their UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Null text is treated as empty.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayer.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    list_sums,
    mixed,
    offsets_of,
    concat_ranges,
    find_runs,
    slices_by_weight,
    to_binary_array,
)

# Bytes of text processed per vectorised pass; should be small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = np.array(
    [32 if chr(n) in string.punctuation else n for n in range(256)], np.uint8
)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a column into row slices of about `target_bytes`, adding 64 bytes of overhead per row."""
    return slices_by_weight(byte_lengths(texts) + 64, target_bytes)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches with a `text` column to about `target_bytes`, regardless of Spark's batching."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in text_slices(batch["text"], target_bytes // 4):
            buffer.append(batch[chunk])
            buffered_bytes += buffer[-1].nbytes + 64 * buffer[-1].num_rows
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end position of each word. Words never cross text boundaries."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    return (in_word & ~continues_word[:-1]).nonzero()[0], (
        in_word & ~continues_word[1:]
    ).nonzero()[0] + 1


def word_counts(texts: pa.Array) -> np.ndarray:
    """Count the words in each text."""
    data, offsets = to_utf8_buffer(texts)
    return np.diff(word_bounds(data, offsets)[0].searchsorted(offsets))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word, and the per-text offsets."""
    data, offsets = to_utf8_buffer(texts)
    starts, ends = word_bounds(data, offsets)
    lowercased = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    n_blocks = (ends - starts + 7) >> 3
    block_indices = concat_ranges(0, n_blocks)
    positions = starts.repeat(n_blocks) + 8 * block_indices
    bytes_left = ends.repeat(n_blocks) - positions
    # Mix each 8-byte block with its distance from the end of the word so the hash is order-sensitive.
    blocks = (
        uint64_windows(lowercased)[positions]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    hashes = list_sums(
        mixed(blocks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64),
        offsets_of(n_blocks),
    )
    return hashes, starts.searchsorted(offsets)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every shingle of `width` consecutive words, and the per-text offsets.

    A text with fewer than `width` words yields a single shingle; a text with no words yields none.
    """
    words, offsets = word_hashes(texts)
    n_words = np.diff(offsets)
    # Zero-pad after each text so that short texts still fill a whole shingle.
    starts = offsets[:-1] + np.arange(len(n_words)) * width
    padded = np.zeros(len(words) + (len(n_words) + 1) * width, np.uint64)
    padded[concat_ranges(starts, n_words)] = words
    combined = padded[:-width].copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += padded[step : step - width]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return mixed(combined[concat_ranges(starts, n_shingles)]), offsets_of(n_shingles)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingle_hashes`, but with each text's hashes sorted and deduplicated."""
    hashes, offsets = shingle_hashes(texts, width)
    is_first = _sort_lists(hashes, offsets)
    return hashes[is_first], offsets_of(list_sums(is_first, offsets))


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct search term hashes, their frequencies, and the per-text offsets.

    Terms are the words of the lowercased text, with ASCII punctuation treated as whitespace.
    """
    terms, counts, lengths = [], [], []
    for chunk in text_slices(texts):
        data, offsets = to_utf8_buffer(pc.utf8_lower(texts[chunk]))
        hashes, offsets = word_hashes(
            to_binary_array(_PUNCTUATION_TO_SPACE.take(data), offsets)
        )
        is_first = _sort_lists(hashes, offsets)
        terms.append(hashes[is_first].view(np.int64))
        counts.append(find_runs(is_first)[1].astype(np.int32))
        lengths.append(list_sums(is_first, offsets))
    return (
        np.concatenate(terms),
        np.concatenate(counts),
        offsets_of(np.concatenate(lengths)),
    )


def _sort_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each list in place and return a mask of the first occurrence of each value per list."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return is_first
