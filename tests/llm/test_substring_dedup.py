"""Test suffix arrays against naive sorting and substring dedup against counting every window."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm.anchors import split_into_segments
from assayer.llm.arrays import offsets_of
from assayer.llm.substring_dedup import remove_duplicate_substrings
from assayer.llm.suffix_arrays import compute_lyndon_groups, build_suffix_arrays
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_dataframe,
    generate_near_duplicates,
    generate_text,
    with_conflicting_columns,
)

TEXTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes), max_size=8
)


def concat_with_offsets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), offsets_of(
        np.array([*map(len, texts)], int)
    )


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        n_spans = sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        )
        results.append(
            (
                doc_id,
                len(text),
                n_spans,
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return results


def removed(spark, rows: list[tuple], *dedup_args: int):
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(make_dataframe(spark, rows)), *dedup_args
    )
    return result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = concat_with_offsets(texts)
    order = build_suffix_arrays(data, offsets).tolist()
    for start, end in pairwise(offsets):
        assert order[start:end] == sorted(
            range(start, end), key=lambda i: bytes(data[i:end])
        )


def test_groups_suffixes_by_longest_lyndon_prefix():
    text = b"graindraining\0"
    symbols = np.frombuffer(text, np.uint8).astype(np.uint16)
    group, prefix_end = compute_lyndon_groups(symbols, np.array([0, len(text)]))
    prefixes = {group[i]: text[i : prefix_end[i]] for i in range(len(text) - 1)}
    assert [
        prefixes[n] for n in sorted(prefixes)
    ] == b"aindraining aining dr g gr in n r".split()


@settings(deadline=None)
@given(TEXTS, st.integers(8, 30))
def test_each_window_has_one_anchor_shared_by_identical_windows(texts, window):
    anchors, positions = {}, []
    for text_index, start, n_windows, anchor, _ in zip(
        *split_into_segments(*concat_with_offsets(texts * 2), window)
    ):
        for i in range(start, start + n_windows):
            positions.append((text_index, i))
            assert (
                anchors.setdefault((texts * 2)[text_index][i : i + window], anchor)
                == anchor
            )
    assert positions == [
        (n, i) for n, t in enumerate(texts * 2) for i in range(len(t) - window + 1)
    ]


def test_removes_duplicate_substrings_of_at_least_200_bytes(spark):
    rng = Random(3)
    at_threshold, below_threshold = (rng.randbytes(100).hex()[:n] for n in (200, 199))
    repeated_text = generate_text(rng, 80)
    split_text = rng.randbytes(150).hex()
    texts = [
        *(
            f"{delimiter}{text}{delimiter}"
            for text in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        f"{repeated_text} and between them this {repeated_text}",
        "x" * 200,
        "y" * 201,
        "ab " * 5000,
        *(split_text[:150], split_text[150:], split_text),
        *(f"{at_threshold[::-1]}{letter}" for letter in "éè"),
        rng.randbytes(150_000).hex() + repeated_text,
    ]
    rows = [
        *generate_near_duplicates(),
        *EDGE_CASE_ROWS,
        *enumerate(texts, 1000),
        *[(None, generate_text(rng, 90))] * 2,
    ]
    assert_rows_equal(removed(spark, rows), brute_force_substring_dedup(rows, 200))


def test_skewed_anchors_are_matched_across_shards(spark, no_broadcasts):
    rows = generate_near_duplicates(seed=4) + EDGE_CASE_ROWS
    assert_rows_equal(
        removed(spark, rows, 27, 2), brute_force_substring_dedup(rows, 27)
    )


def test_input_without_duplicates_is_unchanged(spark):
    assert removed(spark, []).isEmpty()
    rows = [(1, generate_text(Random(0), 100))]
    assert_rows_equal(removed(spark, rows), brute_force_substring_dedup(rows, 200))
