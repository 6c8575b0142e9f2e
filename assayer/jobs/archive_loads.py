"""Load legacy JSON Lines logs into a typed `valid/` table and malformed lines into `quarantine/`.

The input is a table of numbered lines, or a folder of files whose names start with the series or
account id. Loads are idempotent: each distinct line is written once, to exactly one output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.operators import archives
from assayer.sources.line_files import read_lines
from assayer.sources.scratch import cached
from assayer.sources.stored_table import UpsertTable
from assayer.sources.tables import read_table


def load_ratio_archive(
    spark: SparkSession, archive_path: str, output_folder: str, from_files: bool = False
) -> DataFrame:
    """Load collector histories and return both stored outputs, distinguished by is_valid."""
    lines_df = read_lines(spark, archive_path, "ratio_archive", from_files)
    return _store_parsed_lines(
        archives.ratio_lines(lines_df), "series_id", output_folder
    )


def load_portfolio_archive(
    spark: SparkSession,
    archive_path: str,
    accounts_path: str,
    feeds_path: str,
    output_folder: str,
    from_files: bool = False,
) -> DataFrame:
    """Load tracker logs, add UTC timestamps and return both stored outputs."""
    parsed_df = archives.portfolio_lines(
        read_lines(spark, archive_path, "portfolio_archive", from_files),
        read_table(spark, accounts_path, "accounts"),
        read_table(spark, feeds_path, "feeds"),
    )
    return _store_parsed_lines(parsed_df.drop("series_id"), "account_id", output_folder)


def _store_parsed_lines(
    parsed_df: DataFrame, id_col: str, output_folder: str
) -> DataFrame:
    key_cols = (id_col, "line_no")
    value_cols = [
        name
        for name in parsed_df.columns
        if name not in (*key_cols, "raw_line", "reason")
    ]

    def upsert_and_read(df: DataFrame, name: str) -> DataFrame:
        table = UpsertTable(
            df.sparkSession, f"{output_folder}/{name}", df.schema.toDDL(), key_cols
        )
        table.upsert_unseen(df)
        return table.read()

    with cached(parsed_df):
        valid_df = upsert_and_read(
            parsed_df.where("reason IS NULL").select(*key_cols, *value_cols), "valid"
        )
        invalid_df = parsed_df.where("reason IS NOT NULL").select(
            *key_cols, "raw_line", "reason"
        )
        invalid_df = upsert_and_read(invalid_df, "quarantine")
    combined_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return combined_df.select(
        *key_cols, col("reason").isNull().alias("is_valid"), *value_cols, "reason"
    )
