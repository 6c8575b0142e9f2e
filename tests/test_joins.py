"""Tests for salted joins on skewed keys, broadcast limits and checkpoint sizing."""

import pytest
from pyspark.sql.functions import array, col, create_map, spark_partition_id, when

from assayer.functions.frames import estimate_source_bytes
from assayer.functions.joins import (
    BROADCAST_ROWS_CONF_KEY,
    is_broadcastable,
    salted_join,
)
from assayer.sources.scratch import checkpointed
from tests.compare import assert_rows_equal


@pytest.fixture
def session(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return new_session


def make_skewed_join_inputs(session):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") > 50, col("id") % 400)
    skewed_df = session.range(4000).select(
        join_key.alias("key"), "id", create_map("id", "id").alias("map")
    )
    return skewed_df, session.range(300).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(session, how):
    skewed_df, lookup_df = make_skewed_join_inputs(session)
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert_rows_equal(
        joined_df.drop("map"), skewed_df.join(lookup_df, "key", how).drop("map")
    )


def test_salted_join_distributes_hot_key_across_all_partitions(session):
    joined_df = salted_join(*make_skewed_join_inputs(session), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row["count"] for row in joined_df.groupBy("task").count().collect()
    ]
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    )


def test_array_elements_count_towards_broadcast_limit(session):
    session.conf.set(BROADCAST_ROWS_CONF_KEY, "25")
    assert is_broadcastable(session.range(10))
    assert not is_broadcastable(
        session.range(10).select(array("id", "id").alias("pair"))
    )


def test_small_checkpoint_is_read_with_few_partitions(session):
    checkpointed_df = checkpointed(session.range(1000, numPartitions=200))
    assert (
        checkpointed_df.rdd.getNumPartitions()
        <= 2 * session.sparkContext.defaultParallelism
    )
    assert checkpointed_df.count() == 1000


def test_size_estimates_do_not_compound_across_checkpoints(session):
    df = session.range(10)
    for _ in range(7):
        df = checkpointed(df.join(df, "id"))
    assert df.count() == 10 and estimate_source_bytes(df) < 2**64
