"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A corpus-wide suffix array is too large for one task, so the corpus is sharded by content. Identical
byte windows have the same anchor (see `anchors`). The segments of each repeated anchor form one
shard, and identical windows are adjacent in its suffix array. A hot anchor is salted across several
shards, whose distinct windows are then matched with each other by a 128-bit digest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from assayer.functions.columns import with_pushdown_barrier, make_struct
from assayer.functions.joins import lookup_join, salted_join
from assayer.llm.anchors import split_into_segments
from assayer.llm.arrays import (
    mixed,
    offsets_of,
    parent_indices,
    concat_ranges,
    slices_by_weight,
    to_binary_array,
    to_list_array,
)
from assayer.llm.corpus import restore_original_columns, nest_original_columns
from assayer.llm.suffix_arrays import build_suffix_arrays
from assayer.llm.text import uint64_windows, text_slices, to_utf8_buffer
from assayer.sources.scratch import checkpointed

_SEGMENTS_PER_BATCH = 20_000
_ANCHORED_SCHEMA = (
    "digest binary, n_bytes int, anchor array<bigint>, start array<int>, end array<int>"
)
_MATCHES_SCHEMA = (
    "text_no bigint, start int, end int, digest_high bigint, digest_low bigint"
)


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, shard_segments: int = 48
) -> DataFrame:
    """Add the columns n_bytes, removed (maximal byte spans, end exclusive) and kept.

    A UTF-8 byte is removed if it lies in a substring of `min_bytes` bytes that also occurs at any
    other position, in the same document or another. All occurrences are removed, including
    overlapping ones. `kept` is binary because a span may end inside a character. `shard_segments`
    does not affect the result.

    Null text is treated as empty. Each input row is one document and produces one output row, so
    duplicate rows count as occurrences of each other. IDs are ignored. Existing columns with the
    same names as the output columns are overwritten.
    """
    if min_bytes < 8:
        raise ValueError(f"min_bytes must be at least 8, not {min_bytes}")
    data = coalesce("text", lit("")).cast("binary")
    digest = unhex(left(sha2(data, 256), lit(32)))
    contents = documents.select(digest.alias("digest"), data.alias("data"))
    contents = contents.where(F.length("data") >= min_bytes)

    text_anchors = _compute_text_anchors(contents, min_bytes)
    texts = checkpointed(
        text_anchors.select("text_no", "digest", "n_bytes", "n_copies")
    )
    shards = _build_shards(contents, text_anchors, texts, min_bytes, shard_segments)
    matches = checkpointed(
        shards.mapInArrow(partial(_search, min_bytes), _MATCHES_SCHEMA)
    )

    full_text_spans = texts.where(col("n_copies") > 1).select(
        "text_no", lit(0), "n_bytes"
    )
    spans = _merge_spans(_find_duplicate_spans(matches).union(full_text_spans)).join(
        texts, "text_no"
    )
    spans = spans.select("digest", "n_copies", "spans")
    rows = nest_original_columns(documents, digest=digest, doc_id=col("doc_id"))
    removed = coalesce("spans", array())
    rows = lookup_join(rows, spans, ["digest"], "left", "n_copies").select(
        "row",
        with_pushdown_barrier(
            data=coalesce("row.text", lit("")).cast("binary"), removed=removed
        ),
    )
    return restore_original_columns(
        rows,
        n_bytes=F.length("data").cast("long"),
        removed=col("removed"),
        kept=_remove_spans(col("data"), col("removed")),
    )


def _compute_text_anchors(contents: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct text with its ID, copy count, anchors and their window ranges."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["data"]):
                data, offsets = to_utf8_buffer(batch["data"][chunk])
                segments = split_into_segments(data, offsets, window)
                # Emit a segment twice if it may contain an internal repeat.
                indices = parent_indices(segments.anchor_recurs + 1)
                list_offsets = segments.text[indices].searchsorted(
                    np.arange(len(offsets))
                )
                start = segments.start[indices]
                end = (segments.start + segments.n_windows)[indices]
                yield pa.record_batch(
                    {
                        "digest": batch["digest"][chunk],
                        "n_bytes": np.diff(offsets).astype(np.int32),
                        "anchor": to_list_array(segments.anchor[indices], list_offsets),
                        "start": to_list_array(start.astype(np.int32), list_offsets),
                        "end": to_list_array(end.astype(np.int32), list_offsets),
                    }
                )

    array_aggs = (first(name).alias(name) for name in ("anchor", "start", "end"))
    distinct_texts = contents.mapInArrow(extract_anchors, _ANCHORED_SCHEMA).groupBy(
        "digest", "n_bytes"
    )
    distinct_texts = distinct_texts.agg(count("*").alias("n_copies"), *array_aggs)
    return checkpointed(
        distinct_texts.withColumn("text_no", monotonically_increasing_id())
    )


def _build_shards(
    contents: DataFrame,
    text_anchors: DataFrame,
    texts: DataFrame,
    window: int,
    shard_segments: int,
) -> DataFrame:
    """Return one row per shard with its segments and whether its anchor is split across shards."""
    anchors = text_anchors.select(
        "text_no", inline(arrays_zip("anchor", "start", "end"))
    )
    anchor_counts = anchors.groupBy("anchor").agg(count("*").alias("n_segments"))
    anchor_counts = checkpointed(anchor_counts.where(col("n_segments") > 1))
    candidates = _merge_spans(
        salted_join(anchors, anchor_counts, ["anchor"], "semi", "n_segments")
    )
    candidates = candidates.join(texts, "text_no").select(
        "digest", "n_copies", "text_no", "spans"
    )

    def extract_passage(span: Column) -> Column:
        length = span.end - span.start + window - 1
        return make_struct(
            start=span.start, data=substring("data", span.start + 1, length)
        )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["data"]):
                data, offsets = to_utf8_buffer(batch["data"][chunk])
                chunk_segments = split_into_segments(data, offsets, window)
                lengths = chunk_segments.n_windows + window - 1
                segment_bytes = data[
                    concat_ranges(
                        offsets[chunk_segments.text] + chunk_segments.start, lengths
                    )
                ]
                start = (
                    batch["start"][chunk].to_numpy()[chunk_segments.text]
                    + chunk_segments.start
                )
                yield pa.record_batch(
                    {
                        "anchor": chunk_segments.anchor,
                        "text_no": batch["text_no"][chunk].take(chunk_segments.text),
                        "start": start.astype(np.int32),
                        "data": to_binary_array(segment_bytes, offsets_of(lengths)),
                    }
                )

    segments = (
        lookup_join(contents, candidates, ["digest"], n_rows="n_copies")
        .select("text_no", inline(transform("spans", extract_passage)))
        .dropDuplicates(["text_no", "start"])
        .mapInArrow(
            extract_segments, "anchor bigint, text_no bigint, start int, data binary"
        )
    )
    hot_anchors = anchor_counts.where(col("n_segments") > shard_segments)
    shard = pmod(xxhash64("text_no", "start"), ceil(col("n_segments") / shard_segments))
    n_partitions = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup_join(segments, hot_anchors, ["anchor"], "left", "n_segments")
        .select("anchor", shard.alias("shard"), "text_no", "start", "data")
        .repartition(n_partitions, "anchor", "shard")
        .groupBy("anchor", "shard")
        .agg(collect_list(struct("text_no", "start", "data")).alias("segments"))
        .select("segments", isnotnull("shard").alias("is_partial"))
    )


def _search(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["segments"].value_lengths().to_numpy()
        for chunk in slices_by_weight(sizes, _SEGMENTS_PER_BATCH):
            shards = _SortedShards(batch[chunk], window)
            yield shards.repeated_spans()
            yield shards.partial_windows()


class _SortedShards:
    """The windows of a batch of shards in suffix order, with segments deduplicated per shard."""

    def __init__(self, shards: pa.RecordBatch, window: int) -> None:
        self.window = window
        segments = shards["segments"].flatten()
        self.text_no = segments.field("text_no").to_numpy()
        self.start = segments.field("start").to_numpy()
        encoded = segments.field("data").dictionary_encode()
        shard_ids = parent_indices(shards["segments"].value_lengths().to_numpy())
        keys, self.first_use, self.distinct_of, n_copies = np.unique_all(
            shard_ids << 32 | encoded.indices.to_numpy()
        )
        shard_ids = keys >> 32
        data, self.offsets = to_utf8_buffer(encoded.dictionary.take(keys & 0xFFFFFFFF))
        self.words, lengths = uint64_windows(data), np.diff(self.offsets)
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(self.offsets[:-1], lengths - window + 1)] = True
        self.is_repeated = is_window_start & (n_copies > 1).repeat(lengths)

        is_partial = shards["is_partial"].to_numpy(zero_copy_only=False)
        needs_sort = is_partial | (np.bincount(shard_ids, n_copies == 1) > 0)
        bounds = self.offsets[shard_ids.searchsorted(np.arange(shards.num_rows + 1))]
        sizes = np.diff(bounds)[needs_sort]
        positions = concat_ranges(bounds[:-1][needs_sort], sizes)
        suffixes = positions[build_suffix_arrays(data[positions], offsets_of(sizes))]
        suffixes = suffixes[is_window_start[suffixes]]

        matches = np.arange(1, len(suffixes))
        for step in self._steps():
            matches = matches[
                self.words[suffixes[matches] + step]
                == self.words[suffixes[matches - 1] + step]
            ]
        self.is_repeated[suffixes[matches]] = self.is_repeated[
            suffixes[matches - 1]
        ] = True
        distinct_windows = np.delete(suffixes, matches)
        self.to_match = distinct_windows[
            is_partial[shard_ids].repeat(lengths)[distinct_windows]
        ]

    def _steps(self) -> list[int]:
        return [self.window - 8, *range(0, self.window - 8, 8)]

    def repeated_spans(self) -> pa.RecordBatch:
        """Return the spans covered by runs of repeated windows, for every segment occurrence."""
        boundaries = np.flatnonzero(np.diff(self.is_repeated, prepend=False))
        run_starts = boundaries[::2]
        run_ends = boundaries[1::2]
        run_offsets = run_starts.searchsorted(self.offsets)
        counts = np.diff(run_offsets)[self.distinct_of]
        run = concat_ranges(run_offsets[self.distinct_of], counts)
        occurrence = parent_indices(counts)
        start = (
            self.start[occurrence]
            + run_starts[run]
            - self.offsets[self.distinct_of[occurrence]]
        )
        end = start + (run_ends - run_starts)[run] + self.window - 1
        null_digest = pa.nulls(len(run), pa.int64())
        return _to_matches_batch(
            pa.array(self.text_no[occurrence]), start, end, null_digest, null_digest
        )

    def partial_windows(self) -> pa.RecordBatch:
        """Return the distinct windows of partial shards, with a null text_no for known duplicates."""
        positions = self.to_match
        high, low = np.zeros((2, len(positions)), np.uint64)
        for step in self._steps():
            high = mixed(high ^ self.words[positions + step])
            low = mixed(low + high)
        segment = self.offsets.searchsorted(positions, "right") - 1
        occurrence = self.first_use[segment]
        start = self.start[occurrence] + positions - self.offsets[segment]
        text_no = pa.array(self.text_no[occurrence], mask=self.is_repeated[positions])
        digest = (pa.array(half.view(np.int64)) for half in (high, low))
        return _to_matches_batch(text_no, start, start + self.window, *digest)


def _to_matches_batch(
    text_no: pa.Array,
    start: np.ndarray,
    end: np.ndarray,
    digest_high: pa.Array,
    digest_low: pa.Array,
) -> pa.RecordBatch:
    columns = [
        text_no,
        start.astype(np.int32),
        end.astype(np.int32),
        digest_high,
        digest_low,
    ]
    return pa.record_batch(
        columns, ["text_no", "start", "end", "digest_high", "digest_low"]
    )


def _find_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Return the duplicate spans found within shards and the windows shared by multiple shards."""
    digest_cols = ["digest_high", "digest_low"]
    windows = matches.where(isnotnull("digest_high"))
    counts = windows.groupBy(*digest_cols).agg(
        count("*").alias("n"), count("text_no").alias("open")
    )
    shared_digests = counts.where((col("n") > 1) & (col("open") > 0))
    cross_shard = lookup_join(
        windows.where(isnotnull("text_no")), shared_digests, digest_cols, "semi", "open"
    )
    within_shard = matches.where(isnull("digest_high"))
    return within_shard.unionByName(cross_shard).select("text_no", "start", "end")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted `spans` array per text."""
    window_spec = Window.partitionBy("text_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_gaps = count_if("after_gap").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", n_gaps)
        .groupBy("text_no", "run")
        .agg(make_struct(start=F.min("start"), end=F.max("end")).alias("span"))
        .groupBy("text_no")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    kept_parts = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(data)),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    # array_join only accepts strings; casting to string and back preserves the bytes.
    return array_join(kept_parts, "").cast("binary")
