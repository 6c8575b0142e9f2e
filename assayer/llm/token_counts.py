"""Token counting under a unigram model, with Viterbi scores shared across common prefixes.

The distinct pre-tokens of a batch are inserted into a trie, level by level. The best segmentation
of a prefix does not depend on what follows, so each node is scored once for all pre-tokens below
it, and a pre-token's terminal node holds its token count.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assayer.llm.arrays import list_sums, offsets_of, parent_indices, concat_ranges
from assayer.llm.text import rebatch, to_utf8_buffer

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Maximum pre-token length in characters. Longer runs without a space are split at this length.
MAX_PRETOKEN = 256

_BATCH_BYTES = 8 << 20
_CHAR_BITS = 21
# A cost packs a fixed-point negative log-probability (high bits) and a token count (low bits).
# Sums are exact, and the minimum cost is the most likely segmentation, with fewer tokens on ties.
_COUNT_BITS = 12
_UNITS_PER_NAT = 1 << 20
_UNKNOWN_PENALTY = 10.0
_INFINITE_COST = 1 << 61
_NO_MATCH = -1


class UnigramModel:
    """A trie of pieces with log-probabilities. Unknown characters fall back to one token per byte."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        prefixes = {
            piece[:n] for piece in log_probabilities for n in range(len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        state_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        # This ordering keeps the edges sorted and makes edge i lead to state i + 1.
        self.edges = np.array(
            [state_ids[p[:-1]] << _CHAR_BITS | ord(p[-1]) for p in prefixes[1:]]
        )
        self.costs = np.full(len(prefixes) + 1, _INFINITE_COST)
        for piece, log_probability in log_probabilities.items():
            self.costs[state_ids[piece]] = _encode_cost(log_probability) + 1
        self.unknown_cost = _encode_cost(
            min(log_probabilities.values()) - _UNKNOWN_PENALTY
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Build a model from a SentencePiece model file; see `load_piece_log_probabilities`."""
        return cls(load_piece_log_probabilities(path))

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Advance each state by one character, returning `_NO_MATCH` where there is no transition."""
        edge_keys = states << _CHAR_BITS | chars
        edge_indices = self.edges.searchsorted(edge_keys)
        return np.where(
            self.edges.take(edge_indices, mode="clip") == edge_keys,
            edge_indices + 1,
            _NO_MATCH,
        )


def load_piece_log_probabilities(path: str) -> dict[str, float]:
    """Load the log-probabilities of the non-special pieces in a SentencePiece model file.

    A unigram model stores log-probabilities directly. A BPE model stores only ranks, which are
    converted to probabilities using Zipf's law, so the token counts only approximate those of BPE.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def _encode_cost(log_probability: float) -> int:
    return round(-log_probability * _UNITS_PER_NAT) << _COUNT_BITS


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Return doc_id, n_pretokens, n_tokens and log_probability for each document.

    As in SentencePiece, the start of the text and each space begin a pre-token with `WORD_START`;
    other whitespace is treated as regular characters. Each pre-token gets its most likely
    segmentation, with ties broken by fewest tokens. Null and empty texts have counts of 0. Each
    input row produces one output row, even if its ID is null or duplicated. Other columns are
    ignored.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_compute_token_stats(batch["text"], model),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), "text")
    schema = (
        "doc_id bigint, n_pretokens bigint, n_tokens bigint, log_probability double"
    )
    return texts.mapInArrow(count_batch_tokens, schema)


def _compute_token_stats(texts: pa.Array, model: UnigramModel) -> dict[str, np.ndarray]:
    word_lists = pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, texts), " ")
    word_offsets = offsets_of(word_lists.value_lengths().fill_null(0).to_numpy())
    words = word_lists.flatten().dictionary_encode()
    prefixed_words = pc.utf8_replace_slice(words.dictionary, 0, 0, WORD_START)
    chars = np.frombuffer(
        to_utf8_buffer(prefixed_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(prefixed_words).to_numpy().astype(np.int64)

    n_pretokens = -(-lengths // MAX_PRETOKEN)
    word_ids = parent_indices(n_pretokens)
    char_offsets = concat_ranges(0, n_pretokens) * MAX_PRETOKEN
    starts = offsets_of(lengths)[word_ids] + char_offsets
    costs = best_segmentation_costs(
        chars, starts, np.minimum(lengths[word_ids] - char_offsets, MAX_PRETOKEN), model
    )

    def sum_per_text(per_pretoken: np.ndarray) -> np.ndarray:
        per_word = list_sums(per_pretoken, offsets_of(n_pretokens))
        return list_sums(per_word[words.indices.to_numpy()], word_offsets)

    return {
        "n_pretokens": sum_per_text(np.ones_like(costs)),
        "n_tokens": sum_per_text(costs & ((1 << _COUNT_BITS) - 1)),
        "log_probability": -sum_per_text(costs >> _COUNT_BITS) / _UNITS_PER_NAT,
    }


def best_segmentation_costs(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: UnigramModel
) -> np.ndarray:
    """Return the minimum segmentation cost of each pre-token, given as a range of `chars`.

    Each node tracks its candidate pieces, the partial matches that may still be extended. A
    candidate has a state in the model's trie and the best cost up to its start. The last candidate
    is always the empty piece that starts at the node itself.
    """
    final_costs = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    node = np.zeros(len(starts), np.int64)
    candidate_offsets = np.array([0, 1])
    candidate_states = np.array([0])
    candidate_costs = np.array([0])
    for depth in range(lengths.max(initial=0)):
        edges, node = np.unique_inverse(
            node << _CHAR_BITS | chars[starts[active] + depth]
        )
        parent = edges >> _CHAR_BITS
        char = edges & ((1 << _CHAR_BITS) - 1)
        n_candidates = np.diff(candidate_offsets)[parent]
        inherited = concat_ranges(candidate_offsets[parent], n_candidates)
        list_offsets = offsets_of(n_candidates)
        state = model.step(candidate_states[inherited], char.repeat(n_candidates))
        cost = candidate_costs[inherited]

        path_costs = cost + model.costs[state]
        last = list_offsets[1:] - 1
        n_bytes = np.searchsorted([0, 0x80, 0x800, 0x10000], char, "right")
        path_costs[last] = np.minimum(
            path_costs[last], cost[last] + model.unknown_cost + n_bytes
        )
        best_costs = np.minimum.reduceat(path_costs, list_offsets[:-1])

        is_match = state != _NO_MATCH
        match_offsets = offsets_of(list_sums(is_match, list_offsets))
        candidate_states = np.insert(state[is_match], match_offsets[1:], 0)
        candidate_costs = np.insert(cost[is_match], match_offsets[1:], best_costs)
        candidate_offsets = match_offsets + np.arange(len(match_offsets))

        is_done = lengths[active] == depth + 1
        final_costs[active[is_done]] = best_costs[node[is_done]]
        active, node = active[~is_done], node[~is_done]
    return final_costs
