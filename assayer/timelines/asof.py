"""As-of joins, implemented as a union and forward fill instead of a range join."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from assayer.functions.clock import seconds
from assayer.timelines.scans import latest
from assayer.timelines.timeline import Timeline

# On timestamp ties, candidates sort before probes so that a probe can match any of them.
_UNION_SORT_ORDER = ("ts", "is_probe", "seq")


@dataclass(frozen=True)
class PolledSource:
    """A table of raw polls and the row-wise transform that decodes and filters it for a join.

    The two are kept separate so that key sizes can be estimated without decoding any rows.
    """

    polls: DataFrame
    prepare: Callable[[DataFrame], DataFrame]


def asof_join(
    probes: PolledSource, candidates: PolledSource, within_seconds: int
) -> Timeline:
    """Return deduplicated probes, each with its series' latest candidate as the `match` struct.

    A candidate matches if its ts is between `within_seconds` before the probe's ts and the probe's
    ts, inclusive. Ties on ts go to the highest seq. `match` is null if no candidate matches.
    """
    candidates_df = candidates.prepare(candidates.polls)
    candidates_df = candidates_df.select(
        "series_id", "ts", "seq", struct("*").alias("candidate")
    )
    key_cols = ("series_id", "ts", "seq")
    timeline = Timeline.of(
        _union_probes_and_candidates(probes.prepare(probes.polls), candidates_df),
        order=_UNION_SORT_ORDER,
        measured_on=_union_probes_and_candidates(
            probes.polls.select(*key_cols), candidates.polls.select(*key_cols)
        ),
    )
    is_within_tolerance = col("match.ts") >= col("ts") - seconds(within_seconds)
    return (
        timeline.distinct()
        .running(match=latest("candidate"))
        .where("is_probe")
        .with_columns(match=when(is_within_tolerance, col("match")))
    )


def _union_probes_and_candidates(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    return probes.withColumn("is_probe", lit(True)).unionByName(
        candidates.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )
