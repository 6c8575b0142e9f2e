"""Test pruned, sharded BM25 search against brute-force scoring of every document."""

import math
import re
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from assayer.llm import search as searching
from assayer.llm.block_maxima import BlockMaxima
from assayer.llm.search import build_index, search
from assayer.llm.text import term_counts
from assayer.llm.wand import Bm25, Queries, Searcher, build_shard
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_dataframe,
    generate_near_duplicates,
    generate_text,
    with_conflicting_columns,
)

QUERIES_SCHEMA = "query_id long, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(r"[^\x09-\x0D\x20-\x2F:-@\[-`{-~]+", (text or "").lower())
    )


def brute_force_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    documents = [
        (doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None
    ]
    doc_freq = Counter(term for _, terms in documents for term in terms)
    avg_length = sum(terms.total() for _, terms in documents) / len(documents)
    idf = {
        t: math.log(1 + (len(documents) - n + 0.5) / (n + 0.5))
        for t, n in doc_freq.items()
    }
    results = []
    for query_id, text in queries:
        query_terms, hits = count_terms(text).keys(), []
        for doc_id, terms in documents:
            norm = 1.2 * (0.25 + 0.75 * terms.total() / avg_length)
            term_scores = [
                idf[t] * terms[t] * 2.2 / (terms[t] + norm)
                for t in query_terms & terms.keys()
            ]
            hits += [(-math.fsum(term_scores), doc_id)] if term_scores else []
        results += [
            (query_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(hits)[:k], 1)
        ]
    return results


def make_searcher(texts: list[str], n_queries: int) -> Searcher:
    """Build a single-shard searcher over `texts`, using the first `n_queries` as queries."""
    shard = build_shard(np.arange(len(texts)), *term_counts(pa.array(texts)))
    terms, _, offsets = term_counts(pa.array(texts[:n_queries]))
    weights = Bm25().weights(shard.n_postings, len(texts))
    queries = Queries(shard.terms, weights, shard.terms.searchsorted(terms), offsets)
    return Searcher(shard, queries, Bm25(), shard.lengths.mean())


def test_top_k_is_exact_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(searching, "_SHARDS_PER_MERGE", 4)
    rows = [
        *generate_near_duplicates(),
        *EDGE_CASE_ROWS,
        (800, generate_text(Random(0), 100_000)),
        (801, "Ta, RI! (mon)"),
    ]
    queries = [*rows[:-14:5], *rows[-14:], (999, "unheard of")]
    index = build_index(
        with_conflicting_columns(make_dataframe(spark, rows)), shard_bytes=20_000
    )
    result_df = search(
        index,
        with_conflicting_columns(make_dataframe(spark, queries, QUERIES_SCHEMA)),
        k=5,
        block_terms=3000,
    )
    assert index.n_shards > 4
    assert_rows_equal(
        result_df, brute_force_search(rows, queries, 5), rel=1e-6, abs_tol=1e-5
    )


def test_pruning_skips_most_documents_without_losing_hits():
    rng = Random(1)
    rows = [(n, generate_text(rng, rng.randint(5, 80))) for n in range(2000)]
    texts = pa.array([text for _, text in rows])
    shard = build_shard(np.arange(len(rows)), *term_counts(texts))
    terms, _, offsets = term_counts(texts[:20])
    weights = Bm25().weights(shard.n_postings, len(rows))
    queries = Queries(shard.terms, weights, shard.terms.searchsorted(terms), offsets)
    searcher = Searcher(shard, queries, Bm25(), shard.lengths.mean())
    actual = [
        doc_id for doc_ids, _ in searcher.results(3, [0.0] * 20) for doc_id in doc_ids
    ]
    assert actual == [hit[2] for hit in brute_force_search(rows, rows[:20], 3)]
    assert searcher.n_scored < 20 * len(rows) / 2


def test_query_blocks_share_index_scan(spark):
    rows = generate_near_duplicates()
    index = build_index(make_dataframe(spark, rows), shard_bytes=20_000)
    n_reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            n_reads.add(batch.num_rows)
            yield batch

    instrumented_index = replace(
        index, shards=index.shards.mapInArrow(count_reads, index.shards.schema)
    )
    n_terms = sum(len(count_terms(text)) for _, text in rows[::5])
    result_df = search(
        instrumented_index,
        make_dataframe(spark, rows[::5], QUERIES_SCHEMA),
        k=5,
        block_terms=n_terms // 5,
    )
    assert_rows_equal(
        result_df, brute_force_search(rows, rows[::5], 5), rel=1e-6, abs_tol=1e-5
    )
    assert n_reads.value <= 2 * index.n_shards


def test_top_k_is_exact_across_multiple_passes_and_waves(spark):
    rows = generate_near_duplicates()
    queries = rows[::40]
    index = build_index(make_dataframe(spark, rows), shard_bytes=500)
    n_terms = sum(len(count_terms(text)) for _, text in queries)
    result_df = search(
        index,
        make_dataframe(spark, queries, QUERIES_SCHEMA),
        k=3,
        block_terms=n_terms // 10,
    )
    assert len(searching._build_wave_filters(index.n_shards)) > 2
    assert_rows_equal(
        result_df, brute_force_search(rows, queries, 3), rel=1e-6, abs_tol=1e-5
    )


def test_skips_posting_lists_shared_by_many_queries():
    # Each synthetic word appears in about 10% of the documents.
    rng = Random(2)
    words = [f"w{n}" for n in range(400)]
    rows = [(n, " ".join(rng.sample(words, rng.randint(5, 80)))) for n in range(2000)]
    searcher = make_searcher([text for _, text in rows], 50)
    hits = searcher.hits(3, np.zeros(50))
    assert hits.doc_ids.tolist() == [
        hit[2] for hit in brute_force_search(rows, rows[:50], 3)
    ]
    doc_freq = Counter(term for _, text in rows for term in count_terms(text))
    n_postings = sum(
        doc_freq[term] for _, text in rows[:50] for term in count_terms(text)
    )
    assert searcher.n_read < n_postings / 10
    assert searcher.n_scored < 50 * len(rows) / 10


@pytest.mark.parametrize(
    "setting", ["_TABLE_LISTS", "_POSTING_COST", "_BATCH", "_SLICE"]
)
def test_keeps_hits_tied_with_score_threshold_under_tight_limits(monkeypatch, setting):
    rows = generate_near_duplicates()
    texts = [text for _, text in rows]
    expected = brute_force_search(rows, rows[:60], 5)
    baseline = list(make_searcher(texts, 60).results(5, np.zeros(60)))
    monkeypatch.setattr(f"assayer.llm.wand.{setting}", 50)
    hits = make_searcher(texts, 60).hits(
        5, np.array([scores[-1] for _, scores in baseline])
    )
    assert hits.doc_ids.tolist() == [hit[2] for hit in expected]
    assert hits.scores.tolist() == [score for _, scores in baseline for score in scores]


@pytest.mark.parametrize("n_lists", [0, 1, 300, 4096])
def test_block_maxima_upper_bound_every_document_score(n_lists):
    rng = np.random.default_rng(n_lists)
    term_scores = np.ceil(2 ** rng.uniform(0, 28, (n_lists, 200))).astype(np.float32)
    term_scores *= rng.random(term_scores.shape) < rng.random(200) ** 6
    maxima = BlockMaxima(
        np.count_nonzero(term_scores, 1),
        term_scores.nonzero()[1],
        term_scores[term_scores > 0],
        200,
    )
    query_mask = rng.random((40, n_lists)) < np.linspace(0, 1, 40)[:, None] ** 4
    bounds = maxima.spread(
        maxima.summed(query_mask.astype(np.float32), np.ones(n_lists, bool))
    )
    assert (bounds >= (query_mask @ term_scores.astype(float))[:, maxima.order]).all()
    assert not bounds[0].any()


def test_empty_index_or_queries_return_no_results(spark):
    queries_df = make_dataframe(spark, [(1, "word")], QUERIES_SCHEMA)
    assert search(build_index(make_dataframe(spark, [])), queries_df).isEmpty()
    assert search(build_index(make_dataframe(spark, [(1, None)])), queries_df).isEmpty()
    assert search(
        build_index(make_dataframe(spark, [(1, "word")])),
        make_dataframe(spark, [], QUERIES_SCHEMA),
    ).isEmpty()
