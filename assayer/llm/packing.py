"""Pack tokenized documents into training sequences, splitting only those that are too long."""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from assayer.llm.arrays import (
    offsets_of,
    parent_indices,
    concat_ranges,
    to_binary_array,
)
from assayer.llm.bin_packing import pack
from assayer.llm.corpus import restore_original_columns, nest_original_columns
from assayer.llm.encoding import Encoder
from assayer.llm.text import rebatch
from assayer.sources.scratch import checkpointed

_BATCH_BYTES = 6 << 20


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece (zero-based), start, length and ids (little-endian,
    32-bit). Each document is encoded as its token ids followed by `end_id`. It is split only if it
    exceeds `capacity`, in which case every piece but the last has exactly that length. A null or
    empty text produces just `end_id`. Every row is treated as a document, even if its id is null
    or duplicated. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch(batches, _BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            n_ids = np.diff(offsets) + 1
            n_pieces = -(-n_ids // capacity)
            doc_indices = parent_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                n_ids[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), offsets_of(lengths)
                    ),
                }
            )
            del ids
            _release_memory()
        del encoder
        _release_memory()

    texts = documents.select(col("doc_id").cast("long"), "text")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_partition, schema)


def _release_memory() -> None:
    """Return unused memory to the OS.

    Allocators retain freed memory, and the Python worker stays alive during later stages.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, shard_pieces: int = 25_000
) -> DataFrame:
    """Assign each piece a sequence_id and offset, leaving no gaps within a sequence.

    Pieces are hash-partitioned evenly into shards of about `shard_pieces` rows, independently of
    their ids, and each shard is packed with `bin_packing.pack`. All shards have a similar length
    distribution, so the overhead is about one partially filled sequence per shard. Every row is
    packed, including duplicates, and length ties are broken by input order. A `length` outside 1
    to `capacity` raises an error. Existing columns with the output names are replaced.
    """
    row_id = monotonically_increasing_id()
    rows = checkpointed(
        nest_original_columns(pieces, number=row_id, length=col("length"))
    )
    n_shards = max(1, math.ceil(rows.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        lengths = shard["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"a piece's length must be from 1 to {capacity}")
        bins = pack(lengths.tolist(), capacity)
        order = np.concatenate(bins)
        counts = np.array([len(bin_items) for bin_items in bins])
        token_offsets = offsets_of(lengths[order])
        return pa.table(
            {
                "number": shard["number"].take(order),
                "sequence_id": parent_indices(counts) * n_shards
                + shard["shard"][0].as_py(),
                "offset": token_offsets[:-1]
                - token_offsets[offsets_of(counts)[:-1]].repeat(counts),
            }
        )

    shard_id = pmod(xxhash64("number"), lit(n_shards)).alias("shard")
    shards = rows.select(shard_id, "number", "length").groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "number bigint, sequence_id bigint, offset bigint"
    )
    packed_pieces = rows.join(assignments, "number")
    return restore_original_columns(
        packed_pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, doc_ids, lengths and ids."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )
