"""Helpers for schemas declared as DDL strings."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


@cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names in schema order."""
    return tuple(StructType.fromDDL(schema).names)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, for directories that have no data yet."""
    fields = StructType.fromDDL(schema)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).limit(0)
