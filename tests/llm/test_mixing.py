"""Test mixing targets against hand-computed cases, and sampling against a sort-based reference."""

from random import Random

import pytest
from pyspark.sql.functions import lit, xxhash64

from assayer.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_dataframe,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = make_dataframe(
        spark, [(s,) for s in ("b", None, "Z", "é", "b", "a10", "a2")], "source string"
    )
    expected = [("Z", 3), ("a10", 1), ("a2", 2), ("b", 3), ("é", 1), (None, 2)]
    assert_rows_equal(assign_cyclic_weights(sources_df, (3, 1, 2)), expected)


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"a": 10, "b": 150, None: 40, "unweighted": 20, "silent": 0}
    documents_df = make_dataframe(
        spark, [(1, "w " * n, source) for source, n in sizes.items()], DOCUMENTS_SCHEMA
    )
    weights_df = make_dataframe(
        spark, [("a", 30.0), ("b", 1.0), (None, 2.0), ("silent", 1.0)], WEIGHTS_SCHEMA
    )
    expected = [
        ("a", 20.0, 2),
        ("b", 230.0, 2),
        (None, 80.0, 2),
        ("unweighted", 0, 0),
        ("silent", 0, 0),
    ]
    assert_rows_equal(
        plan_mix(documents_df, weights_df).select("source", "target", "copies"),
        expected,
    )


def test_samples_documents_with_lowest_pareto_ranks(spark, no_broadcasts):
    rng = Random(0)
    sizes = [int(rng.lognormvariate(3, 1.2)) for _ in range(1500)] + [20_000]
    rows = [
        (doc_id, "w " * size, rng.choice("aaaabbbbcd"))
        for doc_id, size in enumerate(sizes)
    ]
    documents_df = make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    documents_df = documents_df.withColumn("hash", xxhash64(lit(0), "doc_id", "text"))
    weights_df = assign_cyclic_weights(documents_df, (3, 1, 2))
    plan_rows = plan_mix(documents_df, weights_df).collect()
    assert sorted(plan_rows) == sorted(
        plan_mix(documents_df.repartition(5), weights_df).collect()
    )
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))

    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source and row.size]
        full_copies, remainder = divmod(target, sum(row.size for row in source_rows))
        rate = remainder / sum(row.size * row.size.bit_length() for row in source_rows)

        def pareto_rank(row) -> float:
            uniform = row.hash % 2**64 / 2**64
            inclusion_prob = min(1, rate * row.size.bit_length())
            return (
                uniform
                / (1 - uniform)
                * (1 - inclusion_prob)
                / max(inclusion_prob, 1e-300)
            )

        for row in sorted(source_rows, key=pareto_rank):
            assert row.copies == full_copies + (row.size / 2 <= remainder)
            remainder -= row.size
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [(*row, None if i % 3 else "web") for i, row in enumerate(EDGE_CASE_ROWS)]
    documents_df = with_conflicting_columns(
        make_dataframe(spark, [*rows, (5, "w " * 10**6, "book")], DOCUMENTS_SCHEMA)
    )
    weights_df = assign_cyclic_weights(documents_df, (3, 1, 2))
    plan_rows = to_sorted_tuples(
        plan_mix(documents_df, weights_df).select(
            "doc_id", "text", "source", "size", "copies"
        )
    )
    assert len(plan_rows) == len(rows) + 1
    assert all(
        size == len(split_words(text)) and 0 <= copies <= 2
        for _, text, _, size, copies in plan_rows
    )
    expected = [
        (*row[:3], *["mine"] * len(CONFLICTING_COLUMNS))
        for row in plan_rows
        for _ in range(row[4])
    ]
    assert_rows_equal(mix_sources(documents_df, weights_df), expected)


def test_empty_input_returns_empty_result(spark):
    assert mix_sources(
        make_dataframe(spark, [], DOCUMENTS_SCHEMA),
        make_dataframe(spark, [], WEIGHTS_SCHEMA),
    ).isEmpty()
