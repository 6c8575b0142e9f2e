"""Save and load small, fixed-size models and reports as single JSON documents."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def save_record(spark: SparkSession, record: object, path: str) -> None:
    """Write a dataclass as JSON to a new directory. Fails if the path already exists."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(asdict(record)))).write.text(
        path
    )


def load_record[Record](
    spark: SparkSession, record_type: type[Record], path: str
) -> Record:
    """Load a dataclass written by `save_record`."""
    return record_type(**json.loads(spark.read.text(path).first().value))
