"""Small DataFrame-level helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources without running a job; huge if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
