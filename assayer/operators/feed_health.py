"""Availability metrics and payload schema drift for feeds and providers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    flatten,
    inline,
    lit,
    map_entries,
    regexp_replace,
    row_number,
    schema_of_variant,
    transform,
    when,
)

from assayer.functions import json_values as json
from assayer.functions.clock import (
    to_local_date,
    floor_to_minutes,
    minutes_interval,
    seconds_between,
)
from assayer.functions.columns import make_struct
from assayer.operators import index_prices, quotes
from assayer.operators.indicators import with_signals
from assayer.operators.ticks import coalesce_to_unknown
from assayer.strategy import BREAKOUT, Strategy
from assayer.timelines import Timeline
from assayer.timelines.runs import summarise_runs

# Matches a quoted key (captured to preserve it) or a decimal's precision and scale in a variant schema.
_DECIMAL_PRECISION_PATTERN = r"(`[^`]*`)|\(\d+,\d+\)"


def build_health_rollup(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count quote polls by outcome per provider and day, per provider, and in total."""
    outcome_counts = [
        count_if(col("outcome") == name).alias(name) for name in quotes.OUTCOMES
    ]
    daily_counts = (
        _decode_outcomes(polls)
        .distinct()
        .groupBy("series_id", to_local_date("ts").alias("day"))
        .agg(count("*").alias("polls"), *outcome_counts)
    )
    count_columns = ("polls", *quotes.OUTCOMES)
    grouping_id = F.grouping_id()
    level = (
        when(grouping_id == 0, "day")
        .when(grouping_id == 1, "provider")
        .otherwise("total")
    )
    return (
        _with_provider(daily_counts, feeds)
        .rollup("provider", "day")
        .agg(
            level.alias("level"),
            count_distinct("series_id").alias("feed_count"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .select("level", "provider", "day", *count_columns, "feed_count")
        .withColumn("ok_share", col("ok") / col("polls"))
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Return each run of consecutive failed quote polls per feed, with its recovery time."""
    outcomes = Timeline.of(_decode_outcomes(polls), measured_on=polls).distinct()
    runs = summarise_runs(
        outcomes.with_columns(failed=col("outcome") != "ok"),
        "failed",
        count_if(col("outcome") == "rate_limited").alias("rate_limited"),
    )
    return runs.where("failed").select(
        "series_id",
        "first_seq",
        "started_at",
        col("ended_at").alias("last_failed_at"),
        col("followed_at").alias("recovered_at"),
        col("length").alias("polls"),
        "rate_limited",
        seconds_between("started_at", "followed_at").alias("down_seconds"),
    )


def find_provider_incidents(
    quote_polls: DataFrame, index_polls: DataFrame, feeds: DataFrame, min_feeds: int = 3
) -> DataFrame:
    """Find runs of consecutive minutes in which most of a provider's polls were down.

    A poll is down if it got no response or a 5xx status. Each minute must have down polls from at
    least `min_feeds` feeds.
    """
    is_down = coalesce(col("status").between(500, 599), lit(True)).alias("is_down")
    quote_status_df, index_status_df = (
        polls.select("series_id", "seq", "ts", is_down, lit(kind).alias("kind"))
        for kind, polls in enumerate((quote_polls, index_polls))
    )
    minute_counts = (
        quote_status_df.unionByName(index_status_df)
        .distinct()
        .groupBy("series_id", floor_to_minutes("ts").alias("minute"))
        .agg(count("*").alias("polls"), count_if("is_down").alias("down_polls"))
        .join(feeds.select("series_id", "provider").dropna(), "series_id")
    )
    is_affected = col("down_polls") > 0
    is_incident = (count_if(is_affected) >= min_feeds) & (
        2 * F.sum("down_polls") > F.sum("polls")
    )
    # Gaps and islands: minute - rank is constant within a run. Each provider has one row per minute.
    rank = row_number().over(Window.partitionBy("provider").orderBy("minute"))
    incident_minutes = (
        minute_counts.groupBy("provider", "minute")
        .agg(is_incident.alias("is_bad"))
        .where("is_bad")
        .select(
            "provider",
            "minute",
            (col("minute") - minutes_interval(rank)).alias("incident"),
        )
    )
    return (
        minute_counts.join(incident_minutes, ["provider", "minute"])
        .groupBy("provider", "incident")
        .agg(
            F.min("minute").alias("started_at"),
            (F.max("minute") + minutes_interval(1)).alias("ended_at"),
            F.sum("polls").alias("polls"),
            F.sum("down_polls").alias("down_polls"),
            count_distinct(when(is_affected, col("series_id"))).alias("feeds_hit"),
        )
        .drop("incident")
    )


def detect_payload_drift(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Report each provider's JSON keys and types, two levels deep, with first and last seen times.

    Polls are first aggregated by feed and schema, so only one sample body per group is flattened.
    """
    successful_polls = (
        polls.where("status = 200").select("series_id", "seq", "ts", "body").distinct()
    )
    payload_schema = regexp_replace(
        schema_of_variant(json.member("document")), _DECIMAL_PRECISION_PATTERN, "$1"
    )
    schema_samples = (
        json.with_parsed_json(successful_polls, "body", "document")
        .groupBy("series_id", payload_schema)
        .agg(
            count("*").alias("polls"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.min("body").alias("body"),
        )
    )
    return (
        json.with_parsed_json(_with_provider(schema_samples, feeds), "body", "document")
        .select("*", inline(_extract_field_types(json.member("document"))))
        .groupBy("provider", "outer_key", "inner_key", "json_type")
        .agg(
            F.sum("polls").alias("polls"),
            count_distinct("series_id").alias("feed_count"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )


def compute_fallback_signal_impact(
    index_polls: DataFrame, strategy: Strategy = BREAKOUT
) -> DataFrame:
    """Count signals per series with and without fallback prices, and those they cause or suppress."""
    raw_signals = with_signals(index_prices.build_price_timeline(index_polls), strategy)
    # Adding is_fallback to the key windows the successful polls separately without dropping rows.
    keyed_by_fallback = raw_signals.select(
        "price", "is_fallback", col("signal").alias("raw")
    ).per("is_fallback")
    comparison = with_signals(keyed_by_fallback.pinned(), strategy).with_columns(
        clean=when(~col("is_fallback"), col("signal"))
    )
    match_count = count_if(col("raw") == col("clean"))
    return comparison.rows.groupBy("series_id").agg(
        count("*").alias("polls"),
        count_if("is_fallback").alias("fallbacks"),
        count("raw").alias("raw_signals"),
        count("clean").alias("clean_signals"),
        (count("raw") - match_count).alias("spurious"),
        (count("clean") - match_count).alias("hidden"),
    )


def _decode_outcomes(polls: DataFrame) -> DataFrame:
    return quotes.decode(polls).select("series_id", "seq", "ts", "outcome")


def _with_provider(df: DataFrame, feeds: DataFrame) -> DataFrame:
    joined_df = df.join(feeds.select("series_id", "provider"), "series_id", "left")
    return joined_df.withColumn("provider", coalesce_to_unknown("provider"))


def _extract_field_types(document: Column) -> Column:
    """Return an array of (outer_key, inner_key, json_type), or null for a non-object document."""

    def flatten_entry(outer_entry: Column) -> Column:
        def make_field(inner_key: Column, value: Column) -> Column:
            return make_struct(
                outer_key=outer_entry.key,
                inner_key=inner_key,
                json_type=json.json_type(value),
            )

        entries = map_entries(json.object_to_map(outer_entry.value))
        inner_fields = transform(
            entries, lambda entry: make_field(entry.key, entry.value)
        )
        outer_field = array(make_field(lit(None).cast("string"), outer_entry.value))
        return concat(outer_field, coalesce(inner_fields, array()))

    return flatten(transform(map_entries(json.object_to_map(document)), flatten_entry))
