"""Test shingling, connected components, the Jaccard join and MinHash against all-pairs results."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from assayer.llm import jaccard_join
from assayer.llm.components import connected_components
from assayer.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_groups,
    find_similar_components,
)
from assayer.llm.minhash import MinHash, near_duplicate_groups
from assayer.llm.text import shingle_sets, word_counts
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    replace_random_words,
    make_dataframe,
    brute_force_duplicate_groups,
    generate_near_duplicates,
    generate_text,
    shingles_of,
    with_conflicting_columns,
    split_words,
)

SETS_SCHEMA = "set_id long, shingles array<long>"


@given(
    st.lists(st.none() | st.text("aAbé \n\x00\u00a0", max_size=30)), st.integers(1, 5)
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    column = pa.array(["before", *texts], pa.string())[1:]
    values, offsets = shingle_sets(column, width)
    hashed = [set(values[start:end]) for start, end in pairwise(offsets)]
    unhashed = [shingles_of(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]
    assert word_counts(column).tolist() == [len(split_words(text)) for text in texts]


@pytest.mark.parametrize("edges_per_task", [1000, 40])
def test_connected_components_of_path_and_star_graphs(spark, edges_per_task):
    path = Random(0).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges_df = make_dataframe(
        spark, [*pairwise(path), *star, *star, (300, 300)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_rows_equal(connected_components(edges_df, edges_per_task), expected)


def test_jaccard_groups_match_brute_force(spark):
    long_text = generate_text(Random(1), 120_000)
    rows = [
        *generate_near_duplicates(),
        *EDGE_CASE_ROWS,
        (800, long_text),
        (801, replace_random_words(Random(2), long_text, 50)),
    ]
    groups_df = jaccard_groups(
        with_conflicting_columns(make_dataframe(spark, rows)), width=4, min_percent=85
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(rows, 4, 85))


@pytest.mark.parametrize("boundary", [0, 18, 1000])
def test_similarity_threshold_is_inclusive_for_any_size_boundary(spark, boundary):
    sets = [
        range(20),
        range(3, 20),
        range(100, 120),
        range(104, 120),
        range(200, 237),
        range(203, 240),
    ]
    sets_df = make_dataframe(spark, enumerate(map(list, sets)), SETS_SCHEMA)
    assert_rows_equal(find_similar_components(sets_df, 85, boundary), [(1, 0), (5, 4)])


def test_size_boundary_depends_on_posting_list_length(spark):
    def compute_boundary(list_length: int) -> int:
        rows = [(size, [(list_length, 0)] * (size // 5)) for size in (15, 35, 100)]
        schema = "size long, prefix array<struct<n_sets: long, shingle: long>>"
        return choose_size_boundary(make_dataframe(spark, rows, schema))

    assert [compute_boundary(n) for n in (2, 4, 5000)] == [15, 35, 35]


def test_large_near_duplicate_cluster_verifies_linear_number_of_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard_join.verified_links

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "verified_links", count_and_verify)
    text = generate_text(Random(0), 150)
    rows = [
        (0, text),
        *((n, replace_random_words(Random(n), text, 1)) for n in range(1, 600)),
    ]
    assert to_sorted_tuples(
        jaccard_groups(make_dataframe(spark, rows)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 10 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, no_broadcasts):
    rows = generate_near_duplicates(seed=1) + EDGE_CASE_ROWS
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_dataframe(spark, rows))
    )
    groups = brute_force_duplicate_groups(rows, 5, 80)
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(rows, groups)
        if doc_id == component_id
    }
    assert_rows_equal(
        deduplicated_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_minhash_lsh_groups_match_brute_force(spark):
    rows = generate_near_duplicates(seed=2) + EDGE_CASE_ROWS
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_dataframe(spark, rows))
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(rows, 5, 80))


def test_fingerprints_estimate_jaccard_similarity(spark):
    text = generate_text(Random(0), 500)
    long_text = generate_text(Random(1), 100_000)
    pairs = [
        (text, replace_random_words(Random(n), text, n)) for n in (0, 5, 20, 60, 2000)
    ]
    pairs += [
        (long_text, long_text[: len(long_text) // 2]),
        ("a b", "A\nb"),
        ("a b", "b a"),
        ("a", ""),
    ]
    fingerprint_col = MinHash().fingerprint("one")
    comparison_col = MinHash().compare("one", "other")[1]
    pairs_df = make_dataframe(spark, [*pairs, (None, " ")], "one string, other string")
    *results, empty_result = pairs_df.select(
        comparison_col.likeness, fingerprint_col, comparison_col.fingerprint
    ).collect()
    assert tuple(empty_result) == (1.0, b"\xff" * 480, b"\xff" * 480)
    for (estimate, fingerprint_a, fingerprint_b), texts in zip(results, pairs):
        a, b = (shingles_of(text, 5) for text in texts)
        assert estimate == pytest.approx(len(a & b) / len(a | b), abs=0.12)
        assert (fingerprint_a == fingerprint_b) == (a == b)


@pytest.mark.parametrize(
    "operator", [jaccard_groups, drop_near_duplicates, near_duplicate_groups]
)
def test_empty_input_returns_no_groups(spark, operator):
    assert operator(make_dataframe(spark, []).where(lit(False))).isEmpty()


def test_rejects_threshold_of_50_percent(spark):
    with pytest.raises(ValueError, match="over 50"):
        jaccard_groups(make_dataframe(spark, []), min_percent=50)
