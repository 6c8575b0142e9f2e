"""Exact per-group medians that scale to groups of any size."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, median

from assayer.functions.columns import ColumnOrName, to_column
from assayer.functions.joins import lookup_join
from assayer.sources.scratch import checkpointed
from assayer.timelines.cuts import keys_fit_one_task, estimate_num_partitions
from assayer.timelines.scans import total
from assayer.timelines.timeline import Timeline


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    output_col: str,
    known_small: bool = False,
) -> DataFrame:
    """Add the exact median of each row's group, averaging the middle two values for even counts.

    Spark's built-in `median` holds a whole group in one task's memory, so it is used only when
    `known_small` is set or a size check shows the groups fit. Larger ones are ranked in parallel.
    """
    if not known_small:
        df = checkpointed(df)
        if not keys_fit_one_task(df, keys):
            return lookup_join(
                df, compute_median_by_rank(df, keys, value_col, output_col), keys
            )
    return df.withColumn(output_col, median(value_col).over(Window.partitionBy(*keys)))


def compute_median_by_rank(
    df: DataFrame, keys: Sequence[str], value_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Compute each group's median: the mean of values with at most half the rows on either side."""
    ranked = _count_by_value(
        df.select(*keys, to_column(value_col).alias("value")), keys
    ).running(up_to=total("copies"), from_here=total("copies").backward())
    is_middle = F.abs(col("up_to") - col("from_here")) <= col("copies")
    return (
        ranked.rows.where(is_middle).groupBy(*keys).agg(avg("value").alias(output_col))
    )


def _count_by_value(values_df: DataFrame, keys: Sequence[str]) -> Timeline:
    """Return a timeline of each group's distinct values, with their counts in `copies`.

    Large inputs are aggregated in the same bounded-size partitions that later rank them.
    """
    unit_counts_df = values_df.withColumn("copies", lit(1))
    sum_copies = F.sum("copies").alias("copies")
    if (num_partitions := estimate_num_partitions(values_df)) is None:
        counts_df = unit_counts_df.groupBy(*keys, "value").agg(sum_copies)
        return Timeline.of(counts_df, keys, ["value"], measured_on=values_df)
    timeline = replace(
        Timeline.of(unit_counts_df, keys, ["value"]), n_tasks=num_partitions
    )
    repartitioned = timeline.without_piles("copies").dealt()
    return repartitioned.with_rows(
        repartitioned.rows.groupBy(*repartitioned.group, "value").agg(sum_copies)
    )
