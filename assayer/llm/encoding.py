"""Encode texts as token ids using a tokenizer definition from the `tokenizers` library."""

from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from assayer.llm.arrays import offsets_of, concat_ranges
from assayer.llm.text import to_utf8_buffer

# Punctuation that can end a word, excluding characters used in contractions or special tokens.
_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;=?@[]^_{}~'
# Latin-1 letters, which normalization never combines with adjacent characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PROBE_TEXT = (
    f" The QUICK  fox's\tden,\r\n\nit'll cost 1,234.50 €! Déjà vu... {_LETTERS}, "
    + " ".join(f"Unworded{mark} a{mark}{mark}." for mark in _TRAILING_PUNCTUATION)
)
# An encoder clears its cache once it holds more than this many words.
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_BATCH = 1 << 15


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    Some tokenizers ignore case and whitespace and never merge letters with trailing punctuation.
    If a probe text confirms this, each distinct word is encoded once and cached, which is several
    times faster. Otherwise, each text is passed to the tokenizer in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self.is_wordwise = False
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        if normalizer and splitter:
            normalized = (
                splitter.pre_tokenize_str(normalizer.normalize_str(char))
                for char in _LETTERS
            )
            self._spelling = {
                ord(char): parts[0][0] for char, parts in zip(_LETTERS, normalized)
            }
            wordwise_ids, _ = self._encode_words(pa.array([_PROBE_TEXT]))
            self.is_wordwise = wordwise_ids.tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if self.is_wordwise:
            return self._encode_words(texts)
        return _flatten_lists(self._ids(text.as_py()) for text in texts)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), _flatten_lists(
            []
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        word_offsets = word_lists.offsets.to_numpy()
        words = word_lists.flatten().dictionary_encode()
        del word_lists
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        n_cached = len(self._known)
        parts = pa.concat_arrays(
            [self._known, _split_trailing_punctuation(words.dictionary)]
        )
        parts = parts.dictionary_encode()
        self._learn(parts.dictionary[n_cached:])
        ids, offsets = _gather_lists(
            *self._known_ids, parts.indices[n_cached:].to_numpy()
        )
        ids, offsets = _gather_lists(ids, offsets[::2], words.indices.to_numpy())
        return ids, offsets[word_offsets]

    def _learn(self, parts: pa.Array) -> None:
        """Encode and cache new parts. Alphabetic ones are normalized and go straight to the model."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids, offsets = _flatten_lists(
            (
                [
                    token.id
                    for token in tokenize(
                        part if part.isascii() else part.translate(char_map)
                    )
                ]
                if is_alpha
                else self._ids(part)
            )
            for part, is_alpha in zip(
                np.asarray(parts), np.asarray(_is_alphabetic(parts)).tolist()
            )
        )
        cached_ids, cached_offsets = self._known_ids
        self._known = pa.concat_arrays([self._known, parts])
        self._known_ids = np.append(cached_ids, ids), np.append(
            cached_offsets, offsets[1:] + len(cached_ids)
        )


def _is_alphabetic(strings: pa.Array) -> pa.Array:
    return pc.match_substring_regex(strings, f"^[{_LETTERS}]+$")


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into (lowercased letters, trailing punctuation), or else (word, "")."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_splittable = _is_alphabetic(stems)
    data, offsets = to_utf8_buffer(
        pc.if_else(is_splittable, pc.ascii_lower(words), words)
    )
    bounds = offsets.repeat(2)[:-1]
    bounds[1::2] += np.where(is_splittable, pc.binary_length(stems), np.diff(offsets))
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def _flatten_lists(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return np.asarray(ids, np.uint32), np.asarray(offsets, np.int64)


def _gather_lists(
    ids: np.ndarray, offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the selected lists, in batches because indices use twice the memory of ids."""
    lengths = np.diff(offsets).astype(np.int32)[list_indices]
    out_offsets = offsets_of(lengths)
    gathered = np.empty(out_offsets[-1], ids.dtype)
    for start in range(0, len(list_indices), _WORDS_PER_BATCH):
        batch = slice(start, start + _WORDS_PER_BATCH)
        indices = concat_ranges(offsets[list_indices[batch]], lengths[batch])
        gathered[out_offsets[start] : out_offsets[start] + len(indices)] = ids[indices]
    return gathered, out_offsets
