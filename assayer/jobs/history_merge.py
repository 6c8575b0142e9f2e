"""Merge legacy log files and overlapping batches of responses into one ratio-history table.

Records for the same feed and timestamp are deduplicated by priority: successful poll, then archive
line, then failed poll. Ties go to the highest seq or line number. This rank is stored as each row's
version, so merges are idempotent and batches may arrive in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from assayer.formats import TOKEN_KEYS, QuoteKeys
from assayer.functions.clock import to_utc_date
from assayer.operators.archives import RATIO_LINE_SCHEMA, ratio_lines
from assayer.operators.quotes import ratio_history
from assayer.sources.line_files import read_lines
from assayer.sources.stored_table import UpsertTable
from assayer.sources.tables import read_table

_FAILED_POLL, _ARCHIVE_LINE, _OK_POLL = range(3)

_NUMERIC_COLUMNS_DDL = ", ".join(f"{name} double" for name in RATIO_LINE_SCHEMA.numbers)
_SCHEMA = (
    f"series_id bigint, timestamp timestamp_ltz, {_NUMERIC_COLUMNS_DDL}, origin string, "
    "trust int, position bigint, day date"
)


def merge_archive(lines_df: DataFrame, table_path: str) -> None:
    """Upsert the valid archive lines into the history table."""
    valid_df = ratio_lines(lines_df).where("reason IS NULL")
    version_cols = {"trust": lit(_ARCHIVE_LINE), "position": col("line_no")}
    _upsert_history(
        valid_df.withColumns({"origin": lit("archive"), **version_cols}), table_path
    )


def merge_polls(
    polls_df: DataFrame, table_path: str, keys: QuoteKeys = TOKEN_KEYS
) -> None:
    """Upsert one batch of quote responses into the history table."""
    priority = when(col("outcome") == "ok", _OK_POLL).otherwise(_FAILED_POLL)
    version_cols = {"trust": priority, "position": col("seq")}
    _upsert_history(
        ratio_history(polls_df, keys).withColumns(
            {"origin": lit("poll"), **version_cols}
        ),
        table_path,
    )


def merge_stored_archive(
    spark: SparkSession, archive_path: str, table_path: str, from_files: bool = False
) -> None:
    """Upsert an archive (a table of lines or a folder of log files) into the history table."""
    merge_archive(
        read_lines(spark, archive_path, "ratio_archive", from_files), table_path
    )


def merge_stored_polls(
    spark: SparkSession, polls_path: str, table_path: str, keys: QuoteKeys = TOKEN_KEYS
) -> None:
    """Upsert a stored batch of quote responses into the history table."""
    merge_polls(read_table(spark, polls_path, "quote_polls"), table_path, keys)


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the merged history: one row per feed and timestamp, with its origin."""
    return _history_table(spark, table_path).read().drop("trust", "position", "day")


def _upsert_history(updates_df: DataFrame, table_path: str) -> None:
    table = _history_table(updates_df.sparkSession, table_path)
    table.upsert_unseen(
        table.winners(updates_df.withColumn("day", to_utc_date("timestamp")))
    )


def _history_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark,
        path,
        _SCHEMA,
        ("series_id", "timestamp"),
        ("trust", "position"),
        ("day",),
    )
