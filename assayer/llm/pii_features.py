"""Candidate span generation and span-level feature extraction for PII detection."""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from assayer.llm.arrays import (
    GOLDEN_RATIO_64,
    mixed,
    offsets_of,
    parent_indices,
    concat_ranges,
)
from assayer.llm.pii_patterns import luhn_checksum
from assayer.llm.semi_markov import N_FEATURES, Candidates

MAX_TOKENS = 16

# Keywords that precede or appear within PII, grouped by role.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau mme monsieur madame sr sra",
    "secret": "token key secret password passwd pwd apikey bearer",
    "phone": "phone tel mobile fax call",
    "ssn": "ssn",
    "street": "street road avenue lane boulevard drive",
    "number": "version order invoice page chapter figure isbn build commit checksum",
    "at": "at",
    "dot": "dot",
}
_ROLE_BY_WORD = {
    word: role for role, words in CUE_WORDS.items() for word in words.split()
}

# An entity contains a trigger or closely follows one. The pattern works in both Python and RE2.
TRIGGER_PATTERN = (
    rf"[0-9@]|\b(?i:dot|password|passwd|pwd|{CUE_WORDS['title'].replace(' ', '|')})\b"
)
_TRIGGER_RE = re.compile(TRIGGER_PATTERN, re.ASCII)
_TRIGGER_RADIUS = 3
_PASSAGE_RADIUS = 80
_TOKEN_RE = re.compile(r"[^\W_]+|\S")
_TOKENS_PER_BATCH = 4096


def find_passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) context windows around triggers, extended to the nearest spaces.

    All candidate spans lie within these windows.
    """
    end = 0
    while trigger := _TRIGGER_RE.search(text, end):
        start = max(
            end, text.rfind(" ", end, max(end, trigger.start() - _PASSAGE_RADIUS))
        )
        while trigger:
            if trigger.end() + _PASSAGE_RADIUS > end:
                next_space = text.find(" ", trigger.end() + _PASSAGE_RADIUS)
                end = len(text) if next_space < 0 else next_space
            if end == len(text):
                break
            trigger = _TRIGGER_RE.search(text, trigger.end(), end + _PASSAGE_RADIUS)
        yield start, end


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's features in the order that `Tokens` unpacks them."""
    digits = re.sub("[^0-9]", "", token)
    role = _ROLE_BY_WORD.get(token.lower())
    if not token.isalnum():
        kind = shape = token
    elif digits == token:
        kind = "digits"
        shape = f"digits{min(len(token), 20)}{token[0] == '0'}"
    elif digits:
        kind = "mixed"
        shape = f"mixed{min(len(token) // 4, 6)}{token.isupper()}"
    else:
        kind = shape = role or (
            "lower" if token.islower() else f"cased{token.istitle()}"
        )
    return (
        zlib.crc32(kind.encode()),
        zlib.crc32(shape.encode()),
        zlib.crc32(role.encode()) if role not in (None, "at", "dot", "street") else 0,
        token.isalnum() or token in "+(",
        token.isalnum(),
        bool(_TRIGGER_RE.search(token)),
        token.isalpha() and not role,
        token == "@" or role == "at",
        token == "." or role == "dot",
        len(digits),
        len(digits) > 3 or int(digits or 0) > 255,
        luhn_checksum(digits),
        luhn_checksum(digits + "0"),
    )


class Tokens:
    """The concatenated tokens of several passages, with two padding tokens on each side of each.

    A token is a run of letters and digits, or any other single non-whitespace character.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        vocab, padding = {"": 0}, [(0, -1, -1)] * 2
        rows, passage_starts = list(padding), []
        for text in texts:
            passage_starts.append(len(rows))
            matches = _TOKEN_RE.finditer(text)
            rows += [
                (vocab.setdefault(m[0], len(vocab)), *m.span()) for m in matches
            ] + padding
        token_ids, self.start, self.end = np.array(rows).T
        self.firsts = np.array(passage_starts)
        (
            self._kind,
            self._shape,
            self._cue,
            self._may_open,
            self._may_close,
            *count_features,
            luhn_at_end,
            luhn_shifted,
        ) = np.array([_extract_token_features(token) for token in vocab])[token_ids].T
        self._glued = np.append(False, self.start[1:] == self.end[:-1]) & (
            token_ids > 0
        )
        (
            self._triggers,
            self._words,
            self._ats,
            self._dots,
            self._digits,
            self._large,
        ) = map(offsets_of, count_features)
        self._blanks, self._gaps = offsets_of(token_ids == 0), offsets_of(~self._glued)
        # Which digits Luhn doubles depends on the parity of the digit count at the end of the span.
        is_even = self._digits[1:] % 2 == 0
        luhn_by_parity = np.where([is_even, ~is_even], luhn_at_end, luhn_shifted)
        self._luhn = np.stack([offsets_of(sums) for sums in luhn_by_parity])

    def candidates(self) -> Iterator[Candidates]:
        """Yield spans of up to `MAX_TOKENS` that contain or closely follow a trigger, in start order."""
        valid_starts = self._may_open.nonzero()[0]
        for offset in range(0, len(valid_starts), _TOKENS_PER_BATCH):
            start = valid_starts[offset : offset + _TOKENS_PER_BATCH]
            counts = np.minimum(MAX_TOKENS, len(self.start) - start)
            start, end = start[parent_indices(counts)], concat_ranges(start + 1, counts)
            is_near_trigger = (
                self._triggers[end]
                > self._triggers[np.maximum(start - _TRIGGER_RADIUS, 0)]
            )
            is_within_passage = self._blanks[end] == self._blanks[start]
            is_valid = (
                is_near_trigger & is_within_passage & (self._may_close[end - 1] > 0)
            )
            yield Candidates(
                start[is_valid],
                end[is_valid],
                self._features(start[is_valid], end[is_valid]),
            )

    def _features(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        def capped_count(prefix_sums: np.ndarray, cap: int) -> np.ndarray:
            return np.minimum(prefix_sums[end] - prefix_sums[start], cap)

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            position = concat_ranges(0, end - start)
            token_index = start.repeat(end - start) + position
            packed = (
                values[token_index] << 8
                | position << 1
                | (self._glued[token_index] & (position > 0))
            )
            hash_sums = np.append(np.uint64(0), mixed(packed.view(np.uint64)).cumsum())
            return np.diff(hash_sums[offsets_of(end - start)])

        kind = self._kind
        shape = self._shape
        adjacent = self._glued
        cues = self._cue
        n_digits = capped_count(self._digits, 24)
        n_words = capped_count(self._words, 4)
        n_ats = capped_count(self._ats, 2)
        n_dots = capped_count(self._dots, 4)
        n_gaps = np.minimum(self._gaps[end] - self._gaps[start + 1], 6)
        parity = self._digits[end] % 2
        checksum = self._luhn[parity, end] - self._luhn[parity, start]
        passes_luhn = (n_digits >= 13) & (checksum % 10 == 0)
        length_bucket = np.minimum((self.end[end - 1] - self.start[start]) // 4, 10)
        cue = np.zeros_like(start)
        for distance in range(_TRIGGER_RADIUS, 0, -1):
            prev_index = np.maximum(start - distance, 0)
            is_cue = (cues[prev_index] > 0) & (
                self._blanks[prev_index] == self._blanks[start]
            )
            cue = np.where(is_cue, cues[prev_index], cue)
        kind_hash = hash_sequence(kind)
        templates = (
            (np.zeros_like(start),),
            (hash_sequence(shape), passes_luhn),
            (kind_hash, capped_count(self._large, 1)),
            (kind_hash, cue),
            (n_digits, passes_luhn, n_words > 0),
            (n_ats, n_dots, n_gaps),
            (n_ats, n_words, n_gaps),
            (length_bucket, n_gaps > 0, n_digits > 0, cue),
            (
                shape[start],
                np.where(end - start > 1, kind[start + 1] + adjacent[start + 1], 0),
            ),
            (
                shape[end - 1],
                np.where(end - start > 1, kind[end - 2] + adjacent[end - 1], 0),
            ),
            (kind[start - 1], adjacent[start]),
            (kind[end], adjacent[end]),
            (adjacent[start] & adjacent[start - 1], self._may_close[start - 2]),
            (adjacent[end] & adjacent[end + 1], self._may_close[end + 1]),
        )
        features = np.empty((len(start), len(templates)), np.int64)
        # Hash each template into its own index range so rare patterns cannot collide across templates.
        buckets_per_template = N_FEATURES // len(templates)
        for template_index, parts in enumerate(templates):
            key = np.zeros(len(start), np.uint64)
            for part in parts:
                key = (key + part.astype(np.uint64)) * GOLDEN_RATIO_64
            features[:, template_index] = template_index * buckets_per_template + mixed(
                key
            ) % np.uint64(buckets_per_template)
        return features
