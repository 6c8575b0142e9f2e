"""Exact top-k BM25 search: search each shard using global statistics, then merge the results."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from assayer.functions.frames import union_all
from assayer.llm.arrays import (
    from_list_array,
    list_sums,
    offsets_of,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from assayer.llm.text import rebatch, term_counts
from assayer.llm.wand import Bm25, Queries, Searcher, Shard, build_shard
from assayer.sources.scratch import checkpointed

# Each shard is stored as one row, with its arrays serialised as raw bytes of these dtypes.
_SHARD_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<i4",
    "terms": "<i8",
    "n_postings": "<i4",
    "documents": "<i4",
    "counts": "<i4",
}
_HITS_SCHEMA = "query_no bigint, shard_no bigint, hits array<struct<demerit: double, doc_id: bigint>>"
_QUERY_BATCH_BYTES = 1 << 20
_SHARDS_PER_MERGE = 1000
# Reading and preparing a shard costs about as much as searching it for half a block of queries.
_BLOCKS_PER_PASS = 8
_FIRST_WAVE_SHARDS = 8
_WAVE_GROWTH_FACTOR = 6


@dataclass(frozen=True)
class Index:
    """A sharded inverted index with per-term document frequencies and corpus statistics."""

    shards: DataFrame
    frequencies: DataFrame
    n_shards: int
    n_documents: int
    mean_length: float


def build_index(documents: DataFrame, shard_bytes: int = 32 << 20) -> Index:
    """Build a full-text index in shards of about `shard_bytes` of text, without shuffling the text.

    Texts are tokenised by `text.term_counts`. A null text is treated as empty: it counts towards
    the statistics but never matches. Duplicate rows are indexed separately. Rows with a null
    `doc_id` are dropped because results could not identify them. Other columns are ignored.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, shard_bytes):
            shard = build_shard(batch["doc_id"].to_numpy(), *term_counts(batch["text"]))
            arrays = {
                name: to_binary_array(
                    array.astype(_SHARD_DTYPES[name], copy=False), np.r_[0, len(array)]
                )
                for name, array in shard._asdict().items()
            }
            totals = {
                "n_documents": [batch.num_rows],
                "n_terms": [int(shard.lengths.sum())],
            }
            yield pa.record_batch(totals | arrays)

    def extract_doc_freqs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in _decode_shards(batches):
            yield pa.record_batch({"term": arrays["terms"], "n": arrays["n_postings"]})

    array_schema = ", ".join(f"{name} binary" for name in _SHARD_DTYPES)
    texts = documents.where(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), "text"
    )
    shards = texts.mapInArrow(
        build_shards, f"n_documents bigint, n_terms bigint, {array_schema}"
    )
    shards = checkpointed(shards.withColumn("shard_no", monotonically_increasing_id()))
    terms = shards.select("terms", "n_postings").mapInArrow(
        extract_doc_freqs, "term bigint, n int"
    )
    doc_freqs = checkpointed(terms.groupBy("term").agg(F.sum("n").alias("n_documents")))
    n_shards, n_documents, n_terms = shards.agg(
        count("*"), F.sum("n_documents"), F.sum("n_terms")
    ).first()
    mean_length = n_terms / n_documents if n_terms else 1.0
    return Index(shards, doc_freqs, n_shards, n_documents or 0, mean_length)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top k documents per query (query_id, text) as (query_id, rank, doc_id, score).

    A query consists of the distinct terms in its text. Only documents matching at least one term
    are returned, so a null or empty query produces no rows. Ties are broken by `doc_id`. Each row
    is a separate query, even if its id is null or duplicated.

    The index is never shuffled. Queries are collected in blocks of about `block_terms` terms, and
    up to eight blocks are broadcast for each pass over the index.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _QUERY_BATCH_BYTES):
            terms, _, offsets = term_counts(batch["text"])
            yield pa.record_batch(
                {"query_id": batch["query_id"], "terms": to_list_array(terms, offsets)}
            )

    queries = queries.select(col("query_id").cast("long"), "text")
    queries = queries.mapInArrow(
        tokenize_queries, "query_id bigint, terms array<bigint>"
    )
    queries = checkpointed(
        queries.withColumn("query_no", monotonically_increasing_id())
    )
    n_blocks = math.ceil(
        (queries.agg(F.sum(size("terms") + 1)).first()[0] or 1) / block_terms
    )
    n_passes = math.ceil(n_blocks / _BLOCKS_PER_PASS)
    bucketed_queries = queries.withColumn(
        "block", pmod(xxhash64("query_no"), lit(n_blocks))
    )
    hits = union_all(
        _run_search_pass(
            index,
            *_build_weighted_queries(
                index, bucketed_queries, range(n, n_blocks, n_passes), bm25
            ),
            k,
            bm25,
        )
        for n in range(n_passes)
    )
    ranked = hits.join(queries, "query_no").select(
        "query_id", posexplode("hits").alias("n", "hit")
    )
    score = (-col("hit.demerit")).alias("score")
    return ranked.select("query_id", (col("n") + 1).alias("rank"), "hit.doc_id", score)


def _run_search_pass(
    index: Index, query_nos: np.ndarray, queries: Queries, k: int, bm25: Bm25
) -> DataFrame:
    """Search every shard and return (query_no, hits).

    A hit's `demerit` is its negated score, so an ascending sort puts the best hit first. Shards are
    searched in waves, each using the k-th best score so far as its initial pruning threshold.
    """
    sc = index.shards.sparkSession.sparkContext
    sort_order = query_nos.argsort()
    broadcast_queries = sc.broadcast((query_nos, *queries))
    thresholds = np.zeros(len(query_nos))
    top_hits = []
    for wave_filter in _build_wave_filters(index.n_shards):
        if top_hits:
            kth_hits = top_hits[0].select(
                "query_no", get("hits.demerit", k - 1).alias("last")
            )
            kth_hits = kth_hits.dropna().toArrow()
            positions = query_nos.searchsorted(
                kth_hits["query_no"].to_numpy(), sorter=sort_order
            )
            thresholds[sort_order[positions]] = -kth_hits["last"].to_numpy()
        broadcast_thresholds = sc.broadcast(thresholds)
        search_fn = partial(
            _search_shards,
            broadcast_queries,
            broadcast_thresholds,
            k,
            bm25,
            index.mean_length,
        )
        shards = index.shards.where(wave_filter).select("shard_no", *_SHARD_DTYPES)
        hits = union_all([shards.mapInArrow(search_fn, _HITS_SCHEMA), *top_hits])
        top_hits = [checkpointed(_merge_top_k(hits, index.n_shards, k))]
        broadcast_thresholds.destroy()
    broadcast_queries.destroy()
    return top_hits[0].drop("shard_no")


def _build_wave_filters(n_shards: int) -> list[Column]:
    """Return one shard filter per wave.

    Waves grow geometrically, so each contributes about the same number of new top-k hits.
    """
    bounds, end = [0], min(
        _FIRST_WAVE_SHARDS, math.ceil(n_shards / _WAVE_GROWTH_FACTOR)
    )
    while 2 * end < n_shards:
        bounds.append(end)
        end *= _WAVE_GROWTH_FACTOR
    bucket = pmod(xxhash64("shard_no"), lit(max(n_shards, 1)))
    return [
        (bucket >= start) & (bucket < end)
        for start, end in pairwise([*bounds, n_shards])
    ]


def _search_shards(
    asked: Broadcast,
    floors: Broadcast,
    k: int,
    bm25: Bm25,
    mean_length: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for arrays in _decode_shards(batches):
        query_nos, *query_arrays = asked.value
        shard_no = np.full(len(query_nos), arrays.pop("shard_no"))
        shard = Shard(**arrays)
        results = Searcher(shard, Queries(*query_arrays), bm25, mean_length).hits(
            k, floors.value
        )
        hits = pa.StructArray.from_arrays(
            [-results.scores, results.doc_ids], ["demerit", "doc_id"]
        )
        n_hits = np.bincount(results.queries, minlength=len(query_nos))
        columns = [query_nos, shard_no, to_list_array(hits, offsets_of(n_hits))]
        yield pa.record_batch(columns, ["query_no", "shard_no", "hits"]).filter(
            n_hits > 0
        )


def _merge_top_k(hits: DataFrame, n_lists: int, k: int) -> DataFrame:
    """Merge each query's hit lists into its top k, using tree aggregation to limit group size."""
    top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while n_lists > 1:
        n_lists = math.ceil(n_lists / _SHARDS_PER_MERGE)
        merge_bucket = pmod(xxhash64("shard_no"), lit(n_lists)).alias("shard_no")
        hits = hits.groupBy("query_no", merge_bucket).agg(top_k)
    return hits


def _build_weighted_queries(
    index: Index, bucketed_queries: DataFrame, blocks: range, bm25: Bm25
) -> tuple[np.ndarray, Queries]:
    """Collect the query numbers and weighted terms of the queries in `blocks`.

    Each block's queries are sorted by total posting count, so adjacent queries prune similarly.
    """
    query_terms = bucketed_queries.where(col("block").isin(*blocks)).select(
        explode("terms").alias("term")
    )
    term_stats = (
        query_terms.distinct().join(index.frequencies, "term", "left").fillna(0)
    )
    term_stats = term_stats.toArrow().sort_by("term")
    vocabulary = term_stats["term"].to_numpy()
    doc_freqs = term_stats["n_documents"].to_numpy()

    def collect_block(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = (
            bucketed_queries.where(col("block") == block)
            .select("query_no", "terms")
            .toArrow()
        )
        terms, offsets = from_list_array(rows["terms"])
        encoded = pa.array(terms).dictionary_encode()
        term_idx = vocabulary.searchsorted(encoded.dictionary).astype(np.int32)[
            encoded.indices
        ]
        order = list_sums(doc_freqs[term_idx], offsets).argsort()
        n_terms = np.diff(offsets)[order]
        return (
            rows["query_no"].to_numpy()[order],
            term_idx[concat_ranges(offsets[order], n_terms)],
            n_terms,
        )

    query_nos, term_idx, n_terms = map(np.concatenate, zip(*map(collect_block, blocks)))
    weights = bm25.weights(doc_freqs, index.n_documents)
    return query_nos, Queries(vocabulary, weights, term_idx, offsets_of(n_terms))


def _decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each stored shard as a dict of columns, with binary columns decoded to NumPy arrays."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield {
                name: (
                    np.frombuffer(column[row].as_buffer(), _SHARD_DTYPES[name])
                    if name in _SHARD_DTYPES
                    else column[row].as_py()
                )
                for name, column in zip(batch.column_names, batch.columns)
            }
