"""Word shingle set representation of a corpus, shared by the similarity joins.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests. Documents with identical
sets are deduplicated before any join, so a group of duplicates costs no more than one document.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from assayer.functions.columns import make_struct
from assayer.functions.joins import lookup_join, salted_join
from assayer.llm.arrays import list_sums, mixed, to_binary_array, to_list_array
from assayer.llm.text import shingle_sets, text_slices
from assayer.sources.scratch import checkpointed

RaggedArray = tuple[np.ndarray, np.ndarray]


def row_key() -> Column:
    """Return a composite key that distinguishes documents even if `doc_id` is null or duplicated."""
    return make_struct(doc_id="doc_id", text_hash=xxhash64("text"))


class ShingledCorpus:
    """The distinct shingle sets of a corpus, each with a `set_id` and a compact sketch.

    `sketch` maps the (values, offsets) of shingle sets to those of their sketches. Only sketches are
    stored; full sets are recomputed from the text for the few documents that need them.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        sketch: Callable[[np.ndarray, np.ndarray], RaggedArray],
    ) -> None:
        if width < 1:
            raise ValueError(f"a shingle needs at least one word, not {width}")
        self._width = width
        self._texts = documents.select(row_key().alias("key"), "text")

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_slices(batch["text"]):
                    shingles, offsets = shingle_sets(batch["text"][chunk], width)
                    values, sketch_offsets = sketch(shingles, offsets)
                    yield pa.record_batch(
                        {
                            "key": batch["key"][chunk],
                            "n_shingles": np.diff(offsets),
                            "digest": _compute_digests(shingles, offsets),
                            "sketch": to_list_array(
                                values.view(np.int64), sketch_offsets
                            ),
                        }
                    )

        key_type = self._texts.schema["key"].dataType.simpleString()
        schema = (
            f"key {key_type}, n_shingles bigint, digest binary, sketch array<bigint>"
        )
        sketches = self._texts.mapInArrow(compute_sketches, schema)
        self._rows = checkpointed(
            sketches.withColumn("set_id", monotonically_increasing_id())
        )
        sort_key = make_struct(no_id=isnull("key.doc_id"), key="key", set_id="set_id")
        self.sets = checkpointed(
            self._rows.where(col("n_shingles") > 0)
            .groupBy("digest", "n_shingles")
            .agg(F.min(sort_key).alias("first"), count("*").alias("n_rows"))
            .withColumn("set_id", col("first.set_id"))
        )

    def sketch_entries(self) -> DataFrame:
        """Explode each distinct set's sketch into (set_id, entry) rows."""
        duplicate_ids = self._rows.select("set_id").join(self.sets, "set_id", "anti")
        deduplicated = lookup_join(self._rows, duplicate_ids, ["set_id"], "anti")
        return deduplicated.select("set_id", explode("sketch").alias("entry"))

    def shingles_of(self, set_ids: DataFrame) -> DataFrame:
        """Return (set_id, shingles) for the sets whose `set_id` is in `set_ids`."""
        width = self._width

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_slices(batch["text"]):
                    values, offsets = shingle_sets(batch["text"][chunk], width)
                    shingles = to_list_array(values.view(np.int64), offsets)
                    yield pa.record_batch(
                        {"set_id": batch["set_id"][chunk], "shingles": shingles}
                    )

        selected_keys = self.sets.join(set_ids, "set_id", "semi").select(
            "first.key", "set_id"
        )
        texts = lookup_join(self._texts, selected_keys, ["key"]).groupBy("set_id")
        texts = texts.agg(first("text").alias("text"))
        return checkpointed(
            texts.mapInArrow(compute_shingles, "set_id bigint, shingles array<bigint>")
        )

    def groups(self, components: DataFrame) -> DataFrame:
        """Return each document's key and n_shingles, with its group's `first_key` and `group_size`.

        `components` maps set ids to the roots of their connected components. A document without
        shingles forms a singleton group.
        """
        sets_with_root = self.sets.join(
            components.toDF("set_id", "root"), "set_id", "left"
        )
        sets_with_root = sets_with_root.withColumn("root", coalesce("root", "set_id"))
        groups = checkpointed(
            sets_with_root.groupBy("root")
            .agg(
                F.min("first")["key"].alias("first_key"),
                F.sum("n_rows").alias("group_size"),
                count("*").alias("n_sets"),
            )
            .where(col("group_size") > 1)
        )
        set_groups = salted_join(sets_with_root, groups, ["root"], n_rows="n_sets")
        set_groups = set_groups.select("digest", "n_rows", "first_key", "group_size")
        return lookup_join(
            self._rows.drop("sketch"), set_groups, ["digest"], "left", "n_rows"
        ).select(
            "key",
            "n_shingles",
            coalesce("first_key", "key").alias("first_key"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )


def build_group_report(groups: DataFrame) -> DataFrame:
    """Replace the row keys in the output of `ShingledCorpus.groups` with document ids."""
    component_id = col("first_key.doc_id").alias("component_id")
    return groups.select("key.doc_id", "n_shingles", component_id, "group_size")


def verified_links(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return distinct (low, high) set id pairs with Jaccard similarity of at least `min_percent`."""
    ordered_ids = (
        least(*pairs.columns).alias("low"),
        greatest(*pairs.columns).alias("high"),
    )
    endpoints = checkpointed(pairs.select(*ordered_ids).distinct())
    endpoints = endpoints.withColumn("set_id", explode(array("low", "high")))
    candidate_sets = lookup_join(
        sets, endpoints.select("set_id").distinct(), ["set_id"], "semi"
    )
    pair_shingles = salted_join(endpoints, candidate_sets, ["set_id"]).groupBy(
        "low", "high"
    )
    pair_shingles = pair_shingles.agg(collect_list("shingles").alias("both"))
    left, right = col("both")[0], col("both")[1]
    overlap = size(array_intersect(left, right))
    similar_pairs = pair_shingles.where(
        meets_jaccard_threshold(overlap, size(left), size(right), min_percent)
    )
    return checkpointed(similar_pairs.select("low", "high"))


def meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, min_percent: int
) -> Column:
    """Return whether Jaccard similarity is at least `min_percent`, in exact integer arithmetic."""
    total_size = left_size.cast("long") + right_size
    return (100 + min_percent) * overlap.cast("long") >= min_percent * total_size


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    digest_halves = np.stack(
        [list_sums(shingles, offsets), list_sums(mixed(shingles), offsets)], axis=1
    )
    return to_binary_array(digest_halves.ravel(), 2 * np.arange(len(offsets)))
