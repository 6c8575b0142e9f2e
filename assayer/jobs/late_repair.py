"""Backfill a stored signal table with the late-arriving ticks that a stream drops.

The initial load is revision 0. A repair writes a higher revision of only the rows that it changes.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least, lit, struct, when

from assayer.functions.clock import to_local_date
from assayer.functions.joins import lookup_join
from assayer.functions.numeric import is_finite
from assayer.operators.indicators import with_signal_columns, with_signals
from assayer.operators.ticks import TICK_COLUMNS, build_arrival_timeline
from assayer.sources.scratch import checkpointed
from assayer.sources.stored_table import UpsertTable
from assayer.sources.tables import SCHEMAS, read_table
from assayer.strategy import BREAKOUT, Strategy
from assayer.timelines import Timeline

_KEY_COLUMNS = ["series_id", "seq"]


def signal_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of ticks with their atr and signal, partitioned by day."""
    schema = f"{SCHEMAS['ticks']}, atr double, signal string, revision int, day date"
    return UpsertTable(
        spark, path, schema, tuple(_KEY_COLUMNS), ("revision",), partition_by=("day",)
    )


def store_on_time_signals(
    spark: SparkSession, ticks_path: str, table_path: str, strategy: Strategy = BREAKOUT
) -> None:
    """Store the signals as a stream would compute them, excluding late ticks."""
    # Once late ticks are filtered out, arrival order matches event-time order.
    on_time_ticks = (
        _read_arrivals(spark, ticks_path).where("NOT is_late").select("ts", "price")
    )
    signals = with_signals(on_time_ticks.pinned(), strategy)
    initial_df = signals.rows.withColumns(
        {"revision": lit(0), "day": to_local_date("ts")}
    )
    signal_table(spark, table_path).upsert_unseen(initial_df)


def repair_late_ticks(
    spark: SparkSession, ticks_path: str, table_path: str, strategy: Strategy = BREAKOUT
) -> DataFrame:
    """Upsert late ticks and the ticks whose lookback includes one; return old and new values.

    The input is scanned once to find the late ticks. Neighbouring ticks are read from the stored
    day partitions within lookback range of a late tick, and only their signals are recomputed.
    """
    lookback = strategy.warmup
    table = signal_table(spark, table_path)

    def recompute_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        flags = {
            name: F.max("is_late").over(window.rowsBetween(-lookback, lookahead))
            for name, lookahead in (("sees_late", 0), ("is_needed", lookback))
        }
        return with_signal_columns(
            df.withColumns(flags).where("is_needed"), window, strategy
        )

    late_tick = when(col("is_late"), struct(*TICK_COLUMNS, "is_late")).alias("late")
    arrivals_df = _read_arrivals(spark, ticks_path).rows
    tick_counts_df = checkpointed(
        arrivals_df.groupBy(
            "series_id", to_local_date("ts").alias("day"), late_tick
        ).count()
    )
    affected_days_df = checkpointed(_find_affected_days(tick_counts_df, lookback))
    stored_df = lookup_join(
        table.history_near(affected_days_df),
        affected_days_df,
        ["series_id", "day"],
        "semi",
    )

    versioned_values = struct("revision", "atr", "signal")
    on_time_df = stored_df.where("revision = 0").select(
        *TICK_COLUMNS, versioned_values.alias("old")
    )
    merged_df = on_time_df.withColumn("is_late", lit(False)).unionByName(
        tick_counts_df.where("late IS NOT NULL").select("late.*"),
        allowMissingColumns=True,
    )
    repaired_df = (
        Timeline.of(merged_df)
        .sliding(recompute_signals, before=lookback)
        .rows.where("sees_late")
    )
    latest_df = (
        stored_df.where("revision > 0")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.max(versioned_values).alias("now"))
    )
    changes_df = repaired_df.select(*merged_df.columns, "atr", "signal").join(
        latest_df, _KEY_COLUMNS, "left"
    )
    changes_df = checkpointed(changes_df.withColumn("now", coalesce("now", "old")))

    updates_df = changes_df.where("NOT (now.atr <=> atr AND now.signal <=> signal)")
    next_revision = coalesce("now.revision", lit(0)) + 1
    table.upsert(
        updates_df.withColumns({"revision": next_revision, "day": to_local_date("ts")})
    )
    return changes_df.select(
        *_KEY_COLUMNS,
        when(col("is_late"), "insert").otherwise("update").alias("action"),
        col("old.atr").alias("old_atr"),
        col("old.signal").alias("old_signal"),
        *("atr", "signal"),
    )


def _find_affected_days(tick_counts_df: DataFrame, lookback: int) -> DataFrame:
    """Return each series' days with a late tick, or fewer than `lookback` ticks from such a day."""
    daily_df = tick_counts_df.groupBy("series_id", "day").agg(
        F.sum("count").alias("ticks"), (count("late") > 0).alias("has_late")
    )
    asc_window = Window.partitionBy("series_id").orderBy("day")
    desc_window = Window.partitionBy("series_id").orderBy(desc("day"))
    end_offset = col("until")
    start_offset = col("until") - col("ticks")
    ticks_since_late = start_offset - F.max(when(col("has_late"), end_offset)).over(
        asc_window
    )
    ticks_until_late = (
        F.min(when(col("has_late"), start_offset)).over(desc_window) - end_offset
    )
    return (
        daily_df.withColumn("until", F.sum("ticks").over(asc_window))
        .withColumn("between", least(ticks_since_late, ticks_until_late))
        .where(col("between") < lookback)
        .select("series_id", "day")
    )


def _read_arrivals(spark: SparkSession, ticks_path: str) -> Timeline:
    return build_arrival_timeline(
        read_table(spark, ticks_path, "ticks").where(is_finite("price"))
    )
