"""Append-only JSON Lines logs: the ratio history, the portfolio log, alerts and fills."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assayer.sources.folders import Folder
from assayer.sources.schemas import column_names, empty_dataframe

# Write ISO 8601 timestamps with microseconds, and explicit nulls. Spark's defaults lose both.
OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

# Gzip is not splittable, so cap the records per file to allow parallel reads of large logs.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}


@dataclass(frozen=True)
class LogFormat:
    """A reader and writer for a UTF-8 JSON Lines log. Fields are written in schema order."""

    schema: str

    def lines(self, df: DataFrame) -> DataFrame:
        """Select the columns in the log schema."""
        return df.select(*column_names(self.schema))

    def append(self, df: DataFrame, path: str, compressed: bool = False) -> None:
        """Append one line per row to the log.

        If `compressed` is true, write gzip files. A directory may mix gzip and uncompressed files.
        """
        options = OPTIONS | _GZIP_OPTIONS if compressed else OPTIONS
        self.lines(df).write.options(**options).mode("append").json(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all records in the directory, failing on malformed lines instead of returning nulls."""
        if Folder(spark, path).is_empty():
            return empty_dataframe(spark, self.schema)
        reader = spark.read.schema(self.schema).options(**OPTIONS, mode="FAILFAST")
        return self.lines(reader.json(path))


RATIO_HISTORY = LogFormat(
    "series_id bigint, seq bigint, timestamp timestamp_ltz, kvt_usd double, kau_usd double, "
    "kag_usd double, c1usd_usd double, kvt_kau_ratio double, kvt_kag_ratio double, outcome string"
)
PORTFOLIO_LOG = LogFormat(
    "account_id bigint, seq bigint, timestamp timestamp_ntz, c1usd double, kau_grams double, "
    "kau_price double, signal string, portfolio_value double, atr double"
)
WATCH_LOG = LogFormat(f"{PORTFOLIO_LOG.schema}, is_fallback boolean")
ALERT_LOG = LogFormat(
    "series_id bigint, seq bigint, ts timestamp_ntz, signal string, price double, atr double"
)
FILL_LOG = LogFormat(
    "account_id bigint, seq bigint, ts timestamp_ntz, signal string, qty double, price double, "
    "notional double, cash double, units double"
)
