"""Mix sources to target weights using full copies and Pareto order sampling (Rosen, 1997)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from assayer.functions.columns import make_struct
from assayer.functions.joins import lookup_join
from assayer.llm.corpus import restore_original_columns, nest_original_columns
from assayer.llm.text import text_slices, word_counts
from assayer.sources.scratch import checkpointed
from assayer.timelines import Timeline, total


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin in code point order, nulls last."""
    sort_keys = {"is_null": isnull("source"), "name": coalesce("source", lit(""))}
    sources = (
        documents.select("source")
        .distinct()
        .withColumns({"corpus": lit(0), **sort_keys})
    )
    timeline = Timeline.of(checkpointed(sources), ["corpus"], list(sort_keys))
    ranked = timeline.running(place=total(lit(1)))
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.rows.select(
        "source", weights[(col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add size (in words), source_size, target (per source) and copies columns to the documents.

    The budget is `budget_share` times the total word count, allocated to sources according to
    `weights` (source, weight). Each target is capped at `max_copies` times the source size, and
    the excess is redistributed to the other sources by weight.

    Each document gets one copy for every full pass over its source that fits in the target. The
    remainder is filled by a sample with a fixed word count. Inclusion probability is proportional
    to the logarithm of document size, which slightly favours longer documents over stubs.
    Documents are ranked by random odds divided by inclusion odds and selected until the total is
    closest to the target, so the error is at most half a document. The random odds come from a
    hash of seed, id and text, so results are deterministic regardless of partitioning.

    A null source is treated like any other; a source with no weight gets no copies. A null text
    has size 0. Each input row produces one output row. Rows with the same id and text tie in rank
    and are sampled together as one document. Existing columns with the output names are replaced.
    """
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    rows = nest_original_columns(
        documents,
        source=_source_key(),
        size=_word_count("text"),
        draw=(hash_bits + 0.5) / 2.0**52,
    )
    sizes = checkpointed(rows.drop("row"))
    sources = sizes.groupBy("source").agg(
        count("*").alias("n_rows"),
        F.sum("size").alias("source_size"),
        F.sum(col("size") * _sampling_priority()).alias("mass"),
    )
    weights = weights.groupBy(_source_key().alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpointed(
        sources.join(weights, "source", "left").fillna({"weight": 0.0})
    )
    sources = _with_targets(sources, budget_share, max_copies)
    cutoffs = sources.join(_compute_cutoffs(sizes, sources), "source", "left")
    is_sampled = (_rank_bin() < col("last_bin")) | (
        _sampling_rank() <= col("last_rank")
    )
    return restore_original_columns(
        lookup_join(rows, cutoffs, ["source"], n_rows="n_rows"),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=(col("whole") + when(is_sampled, 1).otherwise(0)).cast("int"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each document unchanged, repeated by the number of copies `plan_mix` assigns it."""
    rows = nest_original_columns(
        documents, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    planned = plan_mix(rows, weights, budget_share, max_copies, seed)
    return restore_original_columns(
        planned.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return make_struct(name="source")


def _word_count(text: str) -> Column:
    @arrow_udf("bigint")
    def word_count(texts: pa.Array) -> pa.Array:
        counts = np.empty(len(texts), np.int64)
        for chunk in text_slices(texts):
            counts[chunk] = word_counts(texts[chunk])
        return pa.array(counts)

    return word_count(text)


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add per-source targets, raising words per unit weight until uncapped sources absorb the excess."""
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    rate = 0.0
    while True:
        is_capped = rate * weight >= max_copies * size
        remaining_budget = budget_share * F.sum(size) - F.sum(
            when(is_capped, max_copies * size).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            break
        rate = next_rate
    return (
        sources.withColumn("target", least(rate * weight, max_copies * size))
        .withColumn("whole", coalesce(floor(try_divide("target", size)), lit(0)))
        .withColumn("rest", col("target") - col("whole") * size)
    )


def _sampling_priority() -> Column:
    """Return the bit length of the size, an integer logarithm that sums without rounding error."""
    return when(col("size") > 0, length(F.bin("size"))).otherwise(0)


def _sampling_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 at probability 1, null at probability 0."""
    probability = least(
        col("rest") * _sampling_priority() / greatest("mass", lit(1)), lit(1.0)
    )
    return try_divide(col("draw") / (1 - col("draw")) * (1 - probability), probability)


def _rank_bin() -> Column:
    """Bucket the sampling rank into about sqrt(n_rows) bins of about sqrt(n_rows) documents."""
    return floor((1 - 1 / (1 + _sampling_rank())) * sqrt("n_rows"))


def _compute_cutoffs(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's cutoff bin and the highest rank sampled from that bin.

    Only the bin totals and the documents in the cutoff bin are sorted, so a task sorts about the
    square root of a source's row count.
    """

    def preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("words")

    ranked = lookup_join(sizes, sources, ["source"], n_rows="n_rows").where(
        isnotnull(_sampling_rank())
    )
    ranked = ranked.select(
        "source",
        "rest",
        "size",
        _sampling_rank().alias("rank"),
        _rank_bin().alias("bin"),
    )
    cutoff_bins = (
        ranked.groupBy("source", "rest", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn("wanted", col("rest") - preceding_words("bin"))
        .where(col("wanted") >= 0)
        .groupBy("source")
        .agg(F.max("bin").alias("bin"), F.min("wanted").alias("wanted"))
    )
    return (
        lookup_join(ranked, cutoff_bins, ["source", "bin"])
        .groupBy("source", "bin", "wanted", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "is_taken", preceding_words("rank") + col("words") / 2 <= col("wanted")
        )
        .groupBy("source")
        .agg(
            F.max("bin").alias("last_bin"),
            F.max(when(col("is_taken"), col("rank"))).alias("last_rank"),
        )
    )
