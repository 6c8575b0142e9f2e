"""Read directories of text logs as DataFrames of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    row_number,
    struct,
)

from assayer.sources.schemas import column_names
from assayer.sources.tables import SCHEMAS, read_table

# Captures the leading digits of a file name, as in `1042.jsonl` or `1042-march.jsonl.gz`.
OWNER_ID_PATTERN = r"/(\d+)[^/]*$"


def read_lines(
    spark: SparkSession, path: str, table_name: str, from_files: bool
) -> DataFrame:
    """Read archived log lines from a table or from a directory of text files."""
    if not from_files:
        return read_table(spark, path, table_name)
    return read_numbered_lines(spark, path, owner=column_names(SCHEMAS[table_name])[0])


def read_numbered_lines(
    spark: SparkSession,
    input_dir: str,
    owner: str,
    owner_pattern: str = OWNER_ID_PATTERN,
) -> DataFrame:
    """Read all lines under `input_dir`, including blank ones, as (`owner`, line_no, raw_line).

    The owner ID is the first capture group of `owner_pattern` in the file path; a path without one
    raises an error. Line numbers continue across an owner's files in path order. Each input split
    is numbered by its own task, then offset by the line count of the preceding splits.
    """
    file_path = col("_metadata.file_path")
    owner_id = coalesce(
        regexp_extract(file_path, owner_pattern, 1).try_cast("long"),
        raise_error(concat(lit(f"no {owner} in the path "), file_path)),
    )
    lines_df = spark.read.text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    ).select(
        owner_id.alias(owner),
        struct(file_path, "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("raw_line"),
    )
    cumulative_window = Window.partitionBy(owner).orderBy("split")
    offsets_df = (
        lines_df.groupBy(owner, "split")
        .count()
        .select(
            owner,
            "split",
            (F.sum("count").over(cumulative_window) - col("count")).alias("offset"),
        )
    )
    line_no_in_split = row_number().over(
        Window.partitionBy(owner, "split").orderBy("read_order")
    )
    return lines_df.join(offsets_df, [owner, "split"]).select(
        owner, (col("offset") + line_no_in_split).alias("line_no"), "raw_line"
    )
