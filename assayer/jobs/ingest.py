"""Validate raw ticks into `accepted/` and `quarantine/`, and report counts covering every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from assayer.functions.clock import to_local_date
from assayer.functions.numeric import is_finite
from assayer.operators.ticks import build_arrival_timeline
from assayer.sources.scratch import cached, checkpointed
from assayer.sources.stored_table import UpsertTable
from assayer.sources.tables import SCHEMAS, read_validated_table

_KEY_COLUMNS = ("series_id", "seq")


def ingest_ticks(spark: SparkSession, ticks_path: str, output_folder: str) -> DataFrame:
    """Deduplicate and store ticks, and return the ingest report per series and day.

    A missing or mistyped column fails the job before it writes anything. The job is idempotent:
    reloading the same ticks adds no rows to either output.
    """
    raw_df = read_validated_table(spark, ticks_path, "ticks")
    reason = when(col("price").isNull(), "null_price").when(
        ~is_finite("price"), "non_finite"
    )
    flagged_df = build_arrival_timeline(raw_df).rows.withColumns(
        {"reason": reason, "day": to_local_date("ts")}
    )
    with cached(flagged_df):
        accepted_table(spark, output_folder).upsert_unseen(
            flagged_df.where("reason IS NULL")
        )
        quarantine_table(spark, output_folder).upsert_unseen(
            flagged_df.where("reason IS NOT NULL")
        )
        return checkpointed(_build_ingest_report(flagged_df))


def accepted_table(spark: SparkSession, output_folder: str) -> UpsertTable:
    """Return the table of ticks with a finite price, partitioned by day."""
    schema = f"{SCHEMAS['ticks']}, day date"
    return UpsertTable(
        spark, f"{output_folder}/accepted", schema, _KEY_COLUMNS, partition_by=("day",)
    )


def quarantine_table(spark: SparkSession, output_folder: str) -> UpsertTable:
    """Return the table of rejected ticks and their rejection reasons."""
    schema = f"{SCHEMAS['ticks']}, reason string"
    return UpsertTable(spark, f"{output_folder}/quarantine", schema, _KEY_COLUMNS)


def _build_ingest_report(flagged_df: DataFrame) -> DataFrame:
    is_accepted = col("reason").isNull()
    count_conditions = {
        "null_prices": col("reason") == "null_price",
        "non_finite": col("reason") == "non_finite",
        "accepted": is_accepted,
        "non_positive": is_accepted & (col("price") <= 0),
        "late": col("is_late"),
    }
    return flagged_df.groupBy("series_id", "day").agg(
        F.sum("copies").alias("received"),
        F.sum(col("copies") - 1).alias("repeats"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
