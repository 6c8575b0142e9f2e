"""MinHash signatures of word shingles and near-duplicate detection with LSH banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from assayer.functions.columns import ColumnOrName
from assayer.functions.joins import salted_join
from assayer.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mixed,
    parent_indices,
    to_binary_array,
    to_list_array,
)
from assayer.llm.components import connected_components
from assayer.llm.jaccard_join import validate_min_percent, find_similar_components
from assayer.llm.shingled import (
    RaggedArray,
    ShingledCorpus,
    build_group_report,
    verified_links,
)
from assayer.llm.text import shingle_hashes, text_slices
from assayer.sources.scratch import checkpointed

_SHINGLES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class MinHash:
    """A MinHash family of `n_bands * band_size` permutations over `width`-word shingles.

    Two texts with Jaccard similarity s collide in at least one band with probability
    1 - (1 - s^band_size)^n_bands. With the defaults, that is 99.8% at s = 0.8.
    """

    width: int = 5
    n_bands: int = 20
    band_size: int = 6
    seed: int = 0

    @property
    def length(self) -> int:
        """The signature length, i.e. the number of permutations."""
        return self.n_bands * self.band_size

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the MinHash signature of the full text as binary, four bytes per permutation.

        ASCII case and whitespace differences are ignored. Null texts and texts with no words all
        get the same signature, with every bit set.
        """
        return self.compare(text)[0]["fingerprint"]

    def compare(self, *texts: ColumnOrName) -> Column:
        """Return an array of each text's `fingerprint` and its `likeness` to the first text.

        `likeness` is the fraction of matching signature values, which estimates Jaccard similarity.
        """

        @arrow_udf("array<struct<fingerprint: binary, likeness: double>>")
        def minhash_compare(*columns: pa.Array) -> pa.Array:
            encoded = pa.concat_arrays(columns).fill_null("").dictionary_encode()
            signatures = np.empty((len(encoded.dictionary), self.length), ">u4")
            for chunk in text_slices(encoded.dictionary):
                signatures[chunk] = self.minima(
                    *shingle_hashes(encoded.dictionary[chunk], self.width)
                )
            rows = signatures[encoded.indices.to_numpy().reshape(len(columns), -1).T]
            similarity = (rows == rows[:, :1]).mean(axis=2).ravel()
            fingerprints = to_binary_array(
                rows.ravel(), self.length * np.arange(len(similarity) + 1)
            )
            structs = pa.StructArray.from_arrays(
                [fingerprints, similarity], ["fingerprint", "likeness"]
            )
            return to_list_array(structs, len(columns) * np.arange(len(rows) + 1))

        return minhash_compare(*texts)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each list of shingle hashes, one signature per row.

        For odd a, x -> a * x + b is a permutation of the 64-bit integers, and its top 32 bits are a
        universal hash (Dietzfelbinger et al., 1997).
        """
        coefficients = mixed(
            np.arange(1, 2 * self.length + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            + self.seed
        )
        multipliers = coefficients[::2] | np.uint64(1)
        increments = coefficients[1::2]
        min_hashes = np.full(
            (self.length, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64
        )
        text_indices = parent_indices(np.diff(offsets))
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            run_starts = run_start_mask(text_indices[batch]).nonzero()[0]
            batch_minima = np.empty((self.length, len(run_starts)), np.uint64)
            permuted = np.empty_like(shingles[batch])
            for multiplier, increment, row in zip(
                multipliers, increments, batch_minima
            ):
                np.multiply(shingles[batch], multiplier, out=permuted)
                permuted += increment
                np.minimum.reduceat(permuted, run_starts, out=row)
            batch_texts = text_indices[batch][run_starts]
            min_hashes[:, batch_texts] = np.minimum(
                min_hashes[:, batch_texts], batch_minima
            )
        return (min_hashes.T >> np.uint64(32)).astype(np.uint32)

    def bands(self, shingles: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Compute a 64-bit hash for each LSH band of each signature."""
        position_bits = np.arange(self.length, dtype=np.uint64) << np.uint64(32)
        value_hashes = mixed(self.minima(shingles, offsets) + position_bits)
        band_hashes = value_hashes.reshape(-1, self.band_size).sum(axis=1)
        return band_hashes, self.n_bands * np.arange(len(offsets))


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), min_percent: int = 80
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and group_size per document.

    Documents in the same LSH bucket are candidates, and are linked if the Jaccard similarity of
    their shingle sets is at least `min_percent`. Each candidate is verified only against the first
    member of its bucket. If a bucket of three or more still spans several components, its members
    fall back to the exact similarity join. This finds every link within a bucket without
    generating all of its pairs.

    Null ids and texts, duplicate rows, extra columns and empty inputs are handled as in
    `jaccard_join.jaccard_groups`.
    """
    validate_min_percent(min_percent)
    corpus = ShingledCorpus(documents, minhash.width, minhash.bands)
    bands = corpus.sketch_entries()
    buckets = bands.groupBy("entry").agg(
        F.min("set_id").alias("first"), count("*").alias("n")
    )
    buckets = checkpointed(buckets.where(col("n") > 1))
    members = checkpointed(salted_join(bands, buckets, ["entry"], n_rows="n"))
    shingle_sets = corpus.shingles_of(members)
    candidate_pairs = members.where(col("set_id") != col("first")).select(
        "set_id", "first"
    )
    components = connected_components(
        verified_links(candidate_pairs, shingle_sets, min_percent)
    )

    large_bucket_members = members.where(col("n") > 2)
    root = coalesce("root", "set_id")
    split_buckets = checkpointed(
        large_bucket_members.join(components.toDF("set_id", "root"), "set_id", "left")
        .groupBy("entry", "n")
        .agg((F.min(root) != F.max(root)).alias("is_divided"))
        .where("is_divided")
    )
    if not split_buckets.isEmpty():
        unresolved = salted_join(
            large_bucket_members, split_buckets, ["entry"], "semi", "n"
        )
        exact_components = find_similar_components(
            checkpointed(shingle_sets.join(unresolved, "set_id", "semi")), min_percent
        )
        components = connected_components(components.union(exact_components))
    return build_group_report(corpus.groups(components))
