"""Find maximal runs of consecutive rows with the same column value (gaps and islands)."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, when

from assayer.timelines.scans import latest
from assayer.timelines.timeline import Timeline


def summarise_runs(
    timeline: Timeline, label_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per run of equal `label_col` values in a timeline ordered by (ts, seq).

    The result has the keys, the label and the given aggregates, plus first_seq, started_at,
    ended_at, length, and followed_at: the ts of the row after the run, or null if there is none.
    """

    def mark_run_boundaries(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_run_start = ~col(label_col).eqNullSafe(lag(label_col).over(window))
        return df.withColumns(
            {"opens": is_run_start, "next_ts": lead("ts").over(window)}
        )

    with_boundaries = timeline.sliding(mark_run_boundaries, before=1, after=1)
    with_run_ids = with_boundaries.running(
        first_seq=latest(when(col("opens"), col("seq")))
    )
    return with_run_ids.rows.groupBy(*timeline.keys, "first_seq", label_col).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        count("*").alias("length"),
        when(count("next_ts") == count("*"), F.max("next_ts")).alias("followed_at"),
        *aggregates,
    )
