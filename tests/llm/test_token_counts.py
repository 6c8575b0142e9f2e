"""Test token counts from the shared trie against a separate Viterbi search per pre-token."""

from random import Random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm.arrays import offsets_of
from assayer.llm.queries import COUNTING_VOCABULARY, resolve_tokenizer_path
from assayer.llm.token_counts import (
    MAX_PRETOKEN,
    WORD_START,
    UnigramModel,
    count_tokens,
    load_piece_log_probabilities,
    best_segmentation_costs,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)


def viterbi(
    pretoken: str, pieces: dict[str, float], unknown_log_prob: float
) -> tuple[float, int]:
    best = [(0.0, 0)]
    for end in range(1, len(pretoken) + 1):
        candidates = [
            (
                best[-1][0] - unknown_log_prob,
                best[-1][1] + len(pretoken[end - 1].encode()),
            )
        ]
        for start in range(max(0, end - 16), end):
            if (piece := pretoken[start:end]) in pieces:
                candidates.append((best[start][0] - pieces[piece], best[start][1] + 1))
        best.append(min(candidates))
    return best[-1]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
    ),
    st.lists(st.text("abé😀", min_size=1, max_size=12), max_size=20),
)
def test_prefix_sharing_preserves_token_counts(pieces, pretokens):
    chars = np.array([ord(char) for char in "".join(pretokens)], np.uint32)
    lengths = np.array([len(pretoken) for pretoken in pretokens], int)
    costs = best_segmentation_costs(
        chars, offsets_of(lengths)[:-1], lengths, UnigramModel(pieces)
    )
    unknown_log_prob = min(pieces.values()) - 10
    assert (costs % 4096).tolist() == [
        viterbi(word, pieces, unknown_log_prob)[1] for word in pretokens
    ]


def test_counts_full_documents_without_truncation(spark):
    pieces = load_piece_log_probabilities(resolve_tokenizer_path(COUNTING_VOCABULARY))
    unknown_log_prob = min(pieces.values()) - 10
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(Random(0), 50_000)),
        (2, "unbroken" * 2000),
        (3, "two  spaces\nline"),
    ]
    expected = []
    for doc_id, text in rows:
        words = [WORD_START + word for word in text.split(" ")] if text else []
        pretokens = [
            w[i : i + MAX_PRETOKEN]
            for w in words
            for i in range(0, len(w), MAX_PRETOKEN)
        ]
        best = [viterbi(pretoken, pieces, unknown_log_prob) for pretoken in pretokens]
        expected.append(
            (
                doc_id,
                len(pretokens),
                sum(n for _, n in best),
                -sum(cost for cost, _ in best),
            )
        )
    model = UnigramModel(pieces)
    assert_rows_equal(
        count_tokens(with_conflicting_columns(make_dataframe(spark, rows)), model),
        expected,
        rel=1e-6,
    )
    assert count_tokens(make_dataframe(spark, []), model).isEmpty()
    assert_rows_equal(
        count_tokens(make_dataframe(spark, [(1, None)]), model), [(1, 0, 0, 0.0)]
    )


def test_counts_approximate_sentencepiece_tokenizer(spark):
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    text = generate_text(Random(1), 3000)
    counts_df = count_tokens(
        make_dataframe(spark, [(1, text)]), UnigramModel.from_sentencepiece(path)
    )
    reference_ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    assert counts_df.first().n_tokens == pytest.approx(len(reference_ids), rel=0.06)
