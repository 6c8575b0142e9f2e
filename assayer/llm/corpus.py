"""Corpus table schemas and readers, and helpers for passing input columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MiB, unless the session already sets a limit.

    This does not affect results. Spark's default suits short rows, and uses hundreds of megabytes
    of buffers in each task that reads documents.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(4 << 20))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` with its declared schema.

    The built-in queries start here with any session, so this also calls `limit_arrow_batch_size`.
    """
    limit_arrow_batch_size(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def nest_original_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions and add `working_cols`."""
    aliased_cols = (col.alias(name) for name, col in working_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def restore_original_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Unnest the `row` struct and append `result_cols`, replacing columns of the same name."""
    names = df.schema["row"].dataType.names
    original_cols = (
        F.col("row")[name].alias(name)
        for name in names
        if name.lower() not in result_cols
    )
    # In a single projection, a name inside a lambda could resolve to a restored column's alias.
    computed_df = df.select(
        "row", *(col.alias(name) for name, col in result_cols.items())
    )
    return computed_df.select(*original_cols, *result_cols)
