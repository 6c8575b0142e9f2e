"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from assayer.sources.scratch import checkpointed

BROADCAST_ROWS_CONF_KEY = "spark.assayer.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    n_rows: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `df` across all tasks.

    With P shuffle partitions, the P most frequent keys are salted, so no other key has more rows
    than an average task. Hot keys are found by counting `df`, unless `n_rows` names a column of
    `lookup_df` that holds the counts. Salts are hashed from row values, so retries are
    deterministic.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*join_keys)
    key_counts = (
        lookup_df.select(key_hash, n_rows) if n_rows else df.groupBy(key_hash).count()
    )
    key_counts = key_counts.toDF("key", "n").where(
        col("n") > _SALTS_PER_TASK * n_partitions
    )
    hot_keys = [row.key for row in key_counts.orderBy(desc("n")).take(n_partitions)]
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), how)

    n_salts = when(key_hash.isin(hot_keys), _SALTS_PER_TASK * n_partitions).otherwise(1)
    scalar_cols = [
        df[index]
        for index, field in enumerate(df.schema)
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salted_df = df.withColumn("_salt", pmod(F.hash(key_hash, *scalar_cols), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    n_rows: str | None = None,
) -> DataFrame:
    """Join a narrow lookup table by broadcast if it `is_broadcastable`, else by `salted_join`."""
    lookup_df = checkpointed(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how, n_rows)


def is_broadcastable(df: DataFrame) -> bool:
    """Count a narrow table against the broadcast row limit. Array elements count as rows."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF_KEY, str(DEFAULT_BROADCAST_ROWS))
    )
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    row_weight = sum(
        (coalesce(array_size(name), lit(0)) for name in array_cols), lit(1)
    )
    return (df.agg(F.sum(row_weight)).first()[0] or 0) <= max_rows
