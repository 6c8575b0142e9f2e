"""Test that splitting skewed keys into segments bounds task size without changing results."""

import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, least, lit, when

from assayer.timelines import Timeline, cuts, highest, latest, total
from assayer.timelines.blocks import iter_segment_blocks
from assayer.timelines.medians import with_median
from tests.compare import assert_rows_equal
from tests.made_up import HOT_SERIES_ID, EDGE_CASE_TABLES, START_TIME, make_dataframe


@pytest.fixture
def ticks(spark):
    """Return edge-case ticks with whole-number prices, mostly null so values span many segments."""
    price = when(col("seq") % 41 == 0, (col("seq") % 13).cast("double"))
    return make_dataframe(spark, "ticks", EDGE_CASE_TABLES["ticks"]).withColumn(
        "price", price
    )


def make_same_timestamp_series(spark, num_rows: int):
    """Build a single series whose rows all have the same timestamp."""
    constant_cols = lit(1).alias("series_id"), lit(START_TIME.isoformat()).cast(
        "timestamp_ntz"
    ).alias("ts")
    return spark.range(0, num_rows, 1, 4).select(*constant_cols, col("id").alias("seq"))


def test_small_keys_are_not_segmented(ticks):
    assert not Timeline.of(ticks).is_cut


def test_rows_with_same_timestamp_are_segmented_evenly(spark):
    sizes_df = (
        Timeline.of(make_same_timestamp_series(spark, 2_000_000))
        .rows.groupBy(cuts.SEGMENT_COLUMN)
        .count()
    )
    num_segments, max_segment_rows, total_rows = sizes_df.agg(
        count("*"), F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 2_000_000
    assert num_segments > 12
    assert max_segment_rows < cuts.DEFAULT_MAX_KEY_ROWS / 3


def test_segment_size_grows_to_stay_within_max_cuts(spark, short_segments, monkeypatch):
    monkeypatch.setattr(cuts, "MAX_CUTS", 40)
    assert 5 < Timeline.of(make_same_timestamp_series(spark, 50_000)).cuts.most <= 40


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, short_segments):
    timeline = Timeline.of(
        make_same_timestamp_series(spark, 300).withColumn("seq", least("seq", lit(200)))
    )
    assert timeline.cuts.has_pile
    assert timeline.without_piles().rows.count() == 201


def test_sliding_windows_span_multiple_segments(ticks, short_segments):
    def add_window_columns(df, window):
        rolling_sum = F.sum("price").over(window.rowsBetween(-25, 12))
        return df.withColumns(
            {"around": rolling_sum, "far_back": lag("seq", 25).over(window)}
        )

    segmented = Timeline.of(ticks)
    unsegmented = Timeline(ticks)
    assert segmented.cuts.most > 25
    actual_df, expected_df = (
        timeline.distinct().sliding(add_window_columns, 25, 12).rows
        for timeline in (segmented, unsegmented)
    )
    assert_rows_equal(actual_df.drop(cuts.SEGMENT_COLUMN), expected_df)


def test_running_aggregates_cross_segment_boundaries_in_both_directions(
    ticks, short_segments
):
    aggregates = {}
    for agg_fn in (total, highest, latest):
        aggregates[agg_fn.__name__] = agg_fn("price")
        aggregates[f"{agg_fn.__name__}_before"] = agg_fn("price").before()
        aggregates[f"{agg_fn.__name__}_after"] = agg_fn("price").before().backward()
    segmented, unsegmented = (
        timeline.distinct().running(**aggregates)
        for timeline in (Timeline.of(ticks), Timeline(ticks))
    )
    assert_rows_equal(segmented.rows.select(unsegmented.rows.columns), unsegmented.rows)


def test_last_n_rows_can_span_segments(ticks, short_segments):
    assert_rows_equal(
        Timeline.of(ticks).distinct().last(35), Timeline(ticks).distinct().last(35)
    )


def test_segmented_join_matches_plain_join(spark, ticks, short_segments):
    accounts_df = make_dataframe(
        spark, "accounts", EDGE_CASE_TABLES["accounts"]
    ).select("account_id", "series_id")
    joined_df = Timeline.of(ticks).join(accounts_df).rows.drop(cuts.SEGMENT_COLUMN)
    assert_rows_equal(joined_df, ticks.join(accounts_df, "series_id"))


def test_fan_out_matches_plain_join_for_series_with_many_accounts(
    spark, ticks, whole_or_cut
):
    series_id_col = when(col("id") < 3, 2).otherwise(HOT_SERIES_ID).alias("series_id")
    accounts_df = spark.range(200).select(col("id").alias("account_id"), series_id_col)
    fanned_out_df = Timeline.of(ticks).fan_out(accounts_df, "account_id").rows
    actual_df, expected_df = (
        df.groupBy("account_id").agg(count("*"), F.sum("seq"))
        for df in (fanned_out_df, ticks.join(accounts_df, "series_id"))
    )
    assert_rows_equal(actual_df, expected_df)


def test_map_segments_receives_all_rows_per_key_when_aqe_replans_join(spark):
    # `lookup_df` is estimated as too large to broadcast until its stage has run. With fewer
    # rows in `df`, they would all end up in one task.
    df = spark.range(0, 400_000, 1, 8).select((col("id") % 5).alias("series_id"), "id")
    lookup_df = (
        spark.range(10**8)
        .where("id % 100000000 < 5")
        .select(col("id").alias("series_id"))
    )
    sizes_df = (
        Timeline(df, order=("id",))
        .join(lookup_df, "left")
        .map_segments(
            lambda block: block.extended(block.starts, size=block.ends - block.starts),
            [],
            "size long",
        )
    )
    assert_rows_equal(sizes_df, [(series_id, 80_000) for series_id in range(5)])


@pytest.mark.parametrize("batch_rows", [1, 3, 4, 100])
def test_blocks_never_split_a_segment(batch_rows):
    segment_lengths = [1, 4, 4, 11, 2, 1]
    table = pa.table(
        {"opens": [i == 0 for length in segment_lengths for i in range(length)]}
    )
    blocks = list(iter_segment_blocks(table.to_batches(batch_rows), "opens"))
    assert [
        size for block in blocks for size in block.ends - block.starts
    ] == segment_lengths
    assert max(map(len, blocks)) <= batch_rows + max(segment_lengths)


def test_medians_are_exact(spark, whole_or_cut):
    rng, groups = random.Random(1), defaultdict(list)
    for key, size, upper_bound in [
        (HOT_SERIES_ID, 400, 1000),
        (2, 301, 1000),
        (3, 200, 2),
        (4, 2, 9),
        (5, 1, 9),
    ]:
        groups[key] = [float(rng.randrange(upper_bound)) for _ in range(size)]
    groups[6] = [1.0] * 80 + [2.0] * 80
    keys, values = zip(*((key, value) for key in groups for value in groups[key]))
    df = spark.createDataFrame(pa.table({"key": keys, "x": values}))
    expected = [
        (key, value, statistics.median(groups[key])) for key, value in zip(keys, values)
    ]
    assert_rows_equal(
        with_median(df, ["key"], "x", "median"), expected, rel=0, abs_tol=0
    )
