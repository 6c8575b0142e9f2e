"""Input table schemas and readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assayer.session import prepare
from assayer.sources.folders import Folder
from assayer.sources.schemas import column_names

_POLL_KEY_SCHEMA = "series_id bigint, seq bigint, ts timestamp_ntz"
_BOOK_LEVELS_TYPE = "array<struct<price: double, qty: double>>"

SCHEMAS = {
    "ticks": f"{_POLL_KEY_SCHEMA}, price double",
    "quote_polls": f"{_POLL_KEY_SCHEMA}, status int, body string",
    "index_polls": f"{_POLL_KEY_SCHEMA}, status int, body string",
    "book_snapshots": f"{_POLL_KEY_SCHEMA}, bids {_BOOK_LEVELS_TYPE}, asks {_BOOK_LEVELS_TYPE}",
    "feeds": (
        "series_id bigint, asset string, provider string, poll_seconds int, utc_offset_minutes int"
    ),
    "accounts": (
        "account_id bigint, series_id bigint, opening_cash double, opening_units double, "
        "risk double"
    ),
    "order_requests": (
        "account_id bigint, seq bigint, signal string, price double, atr double, cash double, "
        "units double, risk double"
    ),
    "strategy_settings": (
        "setting_id bigint, atr_period int, lookback int, rsi_long double, rsi_short double, "
        "risk double"
    ),
    "ratio_archive": "series_id bigint, line_no bigint, raw_line string",
    "portfolio_archive": "account_id bigint, line_no bigint, raw_line string",
}

# Key columns of the tables that hold JSON text, which is small on disk but expensive to parse.
_TEXT_TABLE_KEYS = {
    "quote_polls": ("series_id", "seq"),
    "index_polls": ("series_id", "seq"),
    "ratio_archive": ("series_id", "line_no"),
    "portfolio_archive": ("account_id", "line_no"),
}


class SchemaMismatchError(ValueError):
    """Raised when stored data is missing a declared column or has a different type for it."""


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema declared for the table `name`."""
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _select_and_repartition(df, df, name)


def read_stream(
    spark: SparkSession, path: str, name: str, max_files: int | None
) -> DataFrame:
    """Stream Parquet files from `path`, reading at most `max_files` per micro-batch."""
    static_df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if Folder(spark, path).is_plain_file():
        # The file source requires a directory or glob, so build a glob matching only this file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _select_and_repartition(reader.parquet(path), static_df, name)


def _select_and_repartition(
    df: DataFrame, static_df: DataFrame, name: str
) -> DataFrame:
    """Select the declared columns, repartitioning text tables that would leave most cores idle."""
    df = df.select(*column_names(SCHEMAS[name]))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if name in _TEXT_TABLE_KEYS and 2 * static_df.rdd.getNumPartitions() < num_cores:
        return df.repartition(num_cores, *_TEXT_TABLE_KEYS[name])
    return df


def read_validated_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Like `read_table`, but fail fast on a schema mismatch instead of null-filling columns."""
    actual_types = dict(spark.read.parquet(path).dtypes)
    df = read_table(spark, path, name)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in df.dtypes
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaMismatchError(f"{path} is no {name} table: {'; '.join(errors)}")
    return df


@dataclass(frozen=True)
class Tables:
    """A data directory that stores each table as `<name>.parquet`, indexed by table name.

    Built-in queries start here and accept any session, so construction also prepares the session.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        prepare(self.spark)

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)
