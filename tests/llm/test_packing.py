"""Test the bin-packing reduction against optimal packings and pieces against the tokenizer."""

from functools import cache
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from assayer.llm.bin_packing import find_dominant_bins, pack
from assayer.llm.encoding import Encoder
from assayer.llm.packing import pack_pieces, assemble_sequences, tokenize_into_pieces
from assayer.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aBst'.,!<|>1 \n\t\x0b\x1c\x85\u00a0\u0301\u0338=éÉßİΣ漢😀_-",
    *("<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "The"),
]


@cache
def encoders(name: str) -> tuple[Encoder, Tokenizer]:
    path = resolve_tokenizer_path(name)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@cache
def fewest_bins(sizes: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(rooms)
    options = [
        (*rooms[:i], capacity - sizes[0], *rooms[i + 1 :])
        for i, capacity in enumerate((*rooms, 20))
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(free)))
        for free in options
        if min(free) >= 0
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_dominant_bins_preserve_optimal_bin_count(sizes):
    dominant_bins = find_dominant_bins(sizes, 20)
    remaining = [
        size
        for i, size in enumerate(sizes)
        if not any(i in bin_ for bin_ in dominant_bins)
    ]
    remaining_optimum, optimum = (
        fewest_bins(tuple(sorted(items))[::-1]) for items in (remaining, sizes)
    )
    assert len(dominant_bins) + remaining_optimum == optimum
    bins = pack(sizes, 20)
    assert sorted(i for bin_ in bins for i in bin_) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in bin_) <= 20 for bin_ in bins)


def test_finds_dominant_bins_of_one_to_three_items():
    sizes = [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]
    assert [[sizes[i] for i in bin_] for bin_ in find_dominant_bins(sizes, 100)] == [
        [99],
        [94, 6],
    ]
    sizes = [50, 30, 19, 18]
    assert [sizes[i] for i in find_dominant_bins(sizes, 100)[0]] == [50, 30, 19]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    assert encoder.is_wordwise == (name == PACKING_TOKENIZER)
    ids, offsets = encoder.encode(pa.array(["before", *texts], pa.string())[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_sequences_contain_each_token_exactly_once(spark):
    rng, (_, tokenizer) = Random(0), encoders(PACKING_TOKENIZER)
    rows = [(n, generate_text(rng, rng.randrange(40))) for n in range(600)]
    rows += [
        *EDGE_CASE_ROWS,
        (800, generate_text(rng, 30_000)),
        (801, "a " * 127),
        (802, "a " * 128),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_dataframe(spark, rows)),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        1,
        128,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 128, shard_pieces=400)

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = (
            (start, ids[start : start + 128]) for start in range(0, len(ids), 128)
        )
        expected += [
            (doc_id, start // 128, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert_rows_equal(actual, expected)
    n_tokens = sum(piece[3] for piece in expected)
    assert sum(map(len, sequences.values())) == 4 * n_tokens
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= n_tokens / 128 + 6


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces_df = tokenize_into_pieces(
        make_dataframe(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
    )
    assert pack_pieces(pieces_df).isEmpty()
    with pytest.raises(PythonException, match="length must be"):
        pack_pieces(make_dataframe(spark, [(5000,)], "length long")).collect()
