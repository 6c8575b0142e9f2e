"""Test the predefined queries and the corpus pipeline on realistic tables."""

import hashlib
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

import corpus_pipeline
from assayer.llm import queries
from assayer.llm.corpus import SCHEMAS
from assayer.sources.scratch import checkpointed
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.test_pii import find_pii_reference
from tests.llm.test_search import brute_force_search
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_dataframe,
    brute_force_duplicate_groups,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")


@pytest.fixture(scope="module")
def documents(data_dir):
    return to_sorted_tuples(pq.read_table(f"{data_dir}/documents.parquet"))


@pytest.fixture(scope="module")
def rows(documents):
    return [document[:2] for document in documents]


def test_url_verdicts(spark, data_dir):
    classified = queries.url_verdicts(spark, data_dir).collect()
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert len(classified) == pq.read_metadata(f"{data_dir}/pages.parquet").num_rows
    assert all(
        row.verdict == verdict_by_rule[row.rule] for row in classified if row.rule
    )


def test_source_mix(spark, data_dir):
    by_source = queries.source_mix(spark, data_dir).groupBy("source", "target")
    deviations_df = by_source.agg(F.abs(F.sum("taken") - col("target")) / F.max("size"))
    assert max(row[2] for row in deviations_df.collect()) <= 0.5


def test_similar_groups(spark, data_dir, rows):
    assert_rows_equal(
        queries.similar_groups(spark, data_dir),
        brute_force_duplicate_groups(rows, 4, 85),
    )


def test_personal_data(spark, data_dir, rows):
    kinds = ("email", "ip", "card", "phone")
    expected = []
    for doc_id, text in rows:
        spans = sorted(find_pii_reference(text), key=lambda span: span[1])
        digest = hashlib.sha256(
            ",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()
        ).hexdigest()
        expected.append(
            (doc_id, *(sum(s[0] == kind for s in spans) for kind in kinds), digest)
        )
    assert_rows_equal(queries.personal_data(spark, data_dir).drop("spans"), expected)


def test_related_documents(spark, data_dir, rows):
    expected = brute_force_search(rows, [row for row in rows if row[0] % 20 == 0], 10)
    assert_rows_equal(queries.related_documents(spark, data_dir), expected, rel=1e-6)


def test_repeated_passages(spark, data_dir, rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in brute_force_substring_dedup(
            rows, 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_quality_scores_on_held_out_labels(spark, sample_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    labels = to_sorted_tuples(pq.read_table(f"{sample_dir}/labels.parquet"))
    confusion = Counter(
        (label, scored[doc_id].predicted)
        for doc_id, label, _ in labels
        if scored[doc_id].held_out
    )
    assert (
        confusion[1, 1] >= 50 * confusion[1, 0]
        and confusion[0, 0] >= 9 * confusion[0, 1]
    )


def collect_stage_results(
    spark, documents: list[tuple], data_dir: str
) -> list[list[tuple]]:
    docs_df = make_dataframe(spark, documents, SCHEMAS["documents"])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
        docs_df = checkpointed(
            stage(spark, with_conflicting_columns(docs_df), data_dir)
        )
        results.append(to_sorted_tuples(docs_df))
    return results


def test_each_stage_applies_its_transformation(spark, data_dir, documents):
    input_rows = documents + [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    filtered, deduplicated, redacted, mixed, packed = collect_stage_results(
        spark, input_rows, data_dir
    )

    assert set(filtered) < set(input_rows) and len(filtered) > 0.75 * len(input_rows)
    assert all(split_words(row[1]) for row in filtered)
    groups = brute_force_duplicate_groups([row[:2] for row in filtered], 5, 80)
    assert_rows_equal(
        deduplicated,
        list({row for row, group in zip(filtered, groups) if group[0] == group[2]}),
    )
    assert [row[0] for row in redacted] == [row[0] for row in deduplicated]
    assert any(find_pii_reference(row[1]) for row in deduplicated)
    assert all(
        not find_pii_reference(row[1]) and row[4] == len(row[1]) for row in redacted
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    n_words_after, n_words_before = (
        sum(len(split_words(row[1])) for row in output) for output in (mixed, redacted)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.05)
    assert [row[0] for row in packed if row[1] == 0] == [row[0] for row in mixed]


def test_every_stage_handles_empty_input(spark, data_dir):
    assert collect_stage_results(spark, [], data_dir) == [[]] * 5


def test_pipeline_achieves_high_packing_efficiency(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    n_tokens, n_sequences = packed_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert 0.95 < n_tokens / (4096 * n_sequences) <= 1
