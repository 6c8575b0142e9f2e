"""Compute rolling z-scores of each cross ratio over a trailing one-hour window.

A range frame re-aggregates the whole window for every row, which is quadratic in a dense feed, and
subtracting two running sums loses all precision after one outlier. Instead, the window is split
into the head of the poll's clock hour and the tail of the previous hour. The running moments of
each part only ever add rows, and are merged using the formula of Chan, Golub and LeVeque (1979).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, sqrt, try_divide, when

from assayer.functions.clock import floor_to_minutes, minutes_interval
from assayer.functions.columns import with_pushdown_barrier, explode_cases
from assayer.operators.quotes import PAIRS
from assayer.operators.ratios import NOISE_TOLERANCE, compute_pair_ratios
from assayer.timelines import Timeline, total
from assayer.timelines.scans import Scan

WINDOW_MINUTES = 60
MIN_SAMPLES = 14

# Each poll is exploded into a probe row, a head row in its own hour, and a tail row one hour later.
# Probes sort first, so rows tied with a probe are excluded from its head and included in its tail.
_ROLES = {"probe": 0, "head": 1, "tail": 2}
_WINDOW_PARTS = ("head", "tail")


def ratio_zscores(polls: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Find polls whose ratio is over `threshold` standard deviations from its trailing-hour mean."""
    timeline = Timeline.of(
        _explode_roles(compute_pair_ratios(polls)),
        order=("at", "role", "seq"),
        measured_on=_explode_roles(polls),
    ).sized_by(polls, repeats=len(PAIRS) * len(_ROLES))
    by_hour = timeline.with_columns(hour=floor_to_minutes("at", WINDOW_MINUTES)).per(
        "pair", "hour"
    )
    partial_sums = by_hour.distinct().running(
        **{f"{part}_n": _partial_sum_scan(part, lit(1)) for part in _WINDOW_PARTS},
        **{
            f"{part}_sum": _partial_sum_scan(part, col("ratio"))
            for part in _WINDOW_PARTS
        },
    )
    partial_moments = partial_sums.running(
        **{
            f"{part}_squares": _partial_sum_scan(part, _welford_increment(part))
            for part in _WINDOW_PARTS
        }
    )

    n_head, n_tail = (coalesce(f"{part}_n", lit(0)) for part in _WINDOW_PARTS)
    between_squares = (
        (_partial_mean("head") - _partial_mean("tail")) ** 2
        * n_head
        * n_tail
        / (n_head + n_tail)
    )
    total_squares = _sum(col("head_squares"), col("tail_squares"), between_squares)
    probes = partial_moments.rows.where(
        (col("role") == _ROLES["probe"]) & (n_head + n_tail >= MIN_SAMPLES)
    )
    window_stats = with_pushdown_barrier(
        samples=n_head + n_tail,
        window_mean=_sum(col("head_sum"), col("tail_sum")) / (n_head + n_tail),
        window_sd=sqrt(total_squares / (n_head + n_tail - 1)),
    )
    zscore = col("zscore")
    return (
        probes.select("series_id", "pair", "seq", "ts", "ratio", window_stats)
        .where(col("window_sd") > NOISE_TOLERANCE * col("window_mean"))
        .withColumn(
            "zscore", try_divide(col("ratio") - col("window_mean"), "window_sd")
        )
        .where((F.abs(zscore) > threshold) & ~isnan(zscore))
        .withColumn("stance", when(zscore > 0, "rich").otherwise("cheap"))
    )


def _explode_roles(df: DataFrame) -> DataFrame:
    role_times = {
        "probe": "ts",
        "head": "ts",
        "tail": col("ts") + minutes_interval(WINDOW_MINUTES),
    }
    return df.select(
        "*",
        explode_cases(
            "role", {_ROLES[role]: {"at": role_times[role]} for role in _ROLES}
        ),
    )


def _partial_sum_scan(part: str, value: Column) -> Scan:
    """Build a running sum of `value` over the preceding head rows or the following tail rows."""
    scan = total(when(col("role") == _ROLES[part], value)).before()
    return scan.backward() if part == "tail" else scan


def _partial_mean(part: str) -> Column:
    return col(f"{part}_sum") / col(f"{part}_n")


def _welford_increment(part: str) -> Column:
    """Return a ratio's contribution to the running sum of squared deviations (Welford, 1962)."""
    n_prior = col(f"{part}_n")
    return (col("ratio") - _partial_mean(part)) ** 2 * n_prior / (n_prior + 1)


def _sum(*terms: Column) -> Column:
    return sum(coalesce(term, lit(0.0)) for term in terms)
