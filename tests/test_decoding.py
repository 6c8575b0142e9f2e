"""Tests for parsing responses and log lines. All inputs are synthetic, including malformed ones."""

import math
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from assayer.functions import clock
from assayer.functions.numeric import round_exact
from assayer.operators import archives, feed_health, index_prices, quotes
from tests.compare import assert_rows_equal
from tests.made_up import make_dataframe, make_minute_rows

FAILED_QUOTE = (0.0, 0.0, 0.0, 1.0, 0.0, 0.0)


def make_body_with_gold(gold_entry: str) -> str:
    other_entries = '"velocity-token":{"usd":1000},"silver-token":{"usd":30}'
    return f'{{{other_entries},"dollar-token":{{"usd":0.99987}},"gold-token":{gold_entry}}}'


def ok(gold_price: float, ratio: float) -> tuple:
    return 1000.0, gold_price, 30.0, 0.9999, ratio, 33.333333, "ok"


VALID_BODY = make_body_with_gold('{"usd":150}')
UNEXPECTED_ERROR_RESULT = (*FAILED_QUOTE, "unexpected")
UNPARSABLE_VALUES = [
    "null",
    '"x"',
    '""',
    '"1d"',
    '"0x1p3"',
    '"1,5"',
    '"true"',
    "NaN",
    "1e999",
    "[1]",
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    "{'a':1}",
    VALID_BODY[:-1],
    VALID_BODY * 2,
    f"{VALID_BODY},1",
    f"{VALID_BODY}]",
]
QUOTE_CASES = [
    ((200, VALID_BODY), ok(150.0, 6.666667)),
    ((304, f"\n {VALID_BODY}\r\n"), ok(150.0, 6.666667)),
    ((200, make_body_with_gold('{"usd":" +1.5e2 "}')), ok(150.0, 6.666667)),
    ((200, make_body_with_gold('{"usd":true}')), ok(1.0, 1000.0)),
    ((200, make_body_with_gold('{"usd":null,"usd":150}')), ok(150.0, 6.666667)),
    ((200, make_body_with_gold('3,"gold-token":{"usd":150}')), ok(150.0, 6.666667)),
    ((200, make_body_with_gold('{"\\u0075sd":150}')), ok(150.0, 6.666667)),
    ((200, make_body_with_gold('{"Usd":150}')), ok(0.0, 0.0)),
    ((200, make_body_with_gold("{}")), ok(0.0, 0.0)),
    ((200, make_body_with_gold('{"usd":-5}')), ok(-5.0, 0.0)),
    ((200, make_body_with_gold('{"usd":0.00004}')), ok(0.0, 25_000_000.0)),
    ((200, "{}"), (*FAILED_QUOTE, "ok")),
    ((200, '{"gold-token ":3}'), (*FAILED_QUOTE, "ok")),
    ((429, VALID_BODY), (*FAILED_QUOTE, "rate_limited")),
    ((599, VALID_BODY), (*FAILED_QUOTE, "http_error")),
    ((None, VALID_BODY), UNEXPECTED_ERROR_RESULT),
    *(
        ((200, make_body_with_gold(f'{{"usd":{value}}}')), UNEXPECTED_ERROR_RESULT)
        for value in UNPARSABLE_VALUES
    ),
    *(
        ((200, make_body_with_gold(entry)), UNEXPECTED_ERROR_RESULT)
        for entry in ("null", "3", '"{}"', '[{"usd":1}]')
    ),
    *(((200, body), UNEXPECTED_ERROR_RESULT) for body in INVALID_JSON_OBJECTS),
]


def test_quote_responses_are_parsed_into_history_rows(spark):
    polls_df = make_dataframe(
        spark,
        "quote_polls",
        make_minute_rows([response for response, _ in QUOTE_CASES]),
    )
    history_df = (
        quotes.ratio_history(polls_df)
        .orderBy("seq")
        .drop("series_id", "seq", "timestamp")
    )
    for (response, expected), row in zip(
        QUOTE_CASES, history_df.collect(), strict=True
    ):
        assert tuple(row) == expected, response


def test_failed_index_responses_use_fallback_price_and_record_cause(spark):
    def make_body(rate: str) -> str:
        return f'{{"bpi":{{"USD":{{"rate_float":{rate}}}}}}}'

    cases = [
        ((200, make_body("4820")), (4820 / 31.1035, None)),
        ((200, make_body('" -31.1035"')), (-1.0, None)),
        ((200, make_body("false")), (0.0, None)),
        ((203, make_body("4820")), (155.14, "status")),
        ((None, make_body("4820")), (155.14, "transport")),
        *(
            ((200, body), (155.14, "body"))
            for body in (make_body("null"), make_body('"4,820"'), "{}", None)
        ),
    ]
    polls_df = make_dataframe(
        spark, "index_polls", make_minute_rows([response for response, _ in cases])
    )
    rows = (
        index_prices.decode(polls_df).orderBy("seq").select("price", "cause").collect()
    )
    assert [tuple(row) for row in rows] == [expected for _, expected in cases]


def test_unquoted_nan_and_infinity_are_invalid_json_in_any_field(spark):
    literals = ["1", "NaN", "Infinity", "-Infinity", "+INF", "-INF"]

    def make_polls(fields: str):
        responses = [(200, f'{{{fields},"note":{literal}}}') for literal in literals]
        return make_dataframe(spark, "quote_polls", make_minute_rows(responses))

    def parse_valid_lines(schema: archives.LineSchema, tz_suffix: str):
        numeric_fields = "".join(f',"{name}":1' for name in schema.numbers)
        polls_df = make_polls(
            f'"timestamp":"2026-03-01T00:00:00{tz_suffix}"{numeric_fields}'
        )
        return schema.valid(
            polls_df.toDF(schema.owner, "line_no", "ts", "status", "raw_line")
        )

    quote_polls_df = make_polls('"gold-token":{"usd":150}')
    valid_dfs = [
        quotes.decode(quote_polls_df).where("outcome = 'ok'"),
        index_prices.decode(make_polls('"bpi":{"USD":{"rate_float":1}}')).where(
            "cause IS NULL"
        ),
        parse_valid_lines(archives.RATIO_LINE_SCHEMA, "+00:00"),
        parse_valid_lines(archives.PORTFOLIO_LINE_SCHEMA, ""),
    ]
    assert [[row[1] for row in df.collect()] for df in valid_dfs] == [[1]] * 4
    drift_df = feed_health.detect_payload_drift(
        quote_polls_df, make_dataframe(spark, "feeds", [])
    )
    assert {row.polls for row in drift_df.collect()} == {1}


def test_decode_raises_when_required_session_config_is_missing(spark):
    with pytest.raises(RuntimeError, match="allowDuplicateKeys"):
        quotes.decode(make_dataframe(spark.newSession(), "quote_polls", []))


def test_payload_drift_uses_last_value_of_duplicate_key(spark):
    polls_df = make_dataframe(
        spark,
        "quote_polls",
        make_minute_rows([(200, '{"a":{"b":1},"a":{"c":1,"c":null},"":[]}')]),
    )
    drift_df = feed_health.detect_payload_drift(
        polls_df, make_dataframe(spark, "feeds", [])
    )
    assert_rows_equal(
        drift_df.select("outer_key", "inner_key", "json_type"),
        [("a", None, "object"), ("a", "c", "null"), ("", None, "array")],
    )


def test_log_lines_are_validated_against_schema(spark):
    def make_line(
        timestamp: str = '"2026-03-29T02:30:00"',
        cash: str = "1",
        extra_fields: str = "",
    ) -> str:
        numeric_fields = (
            f'"c1usd":{cash},"kau_grams":2,"kau_price":3,"portfolio_value":7,"atr":0'
        )
        return f'{{"timestamp":{timestamp},{numeric_fields}{extra_fields}}}'

    valid = [
        make_line(),
        make_line('"2024-02-29T23:59:59.5"', "-1e-3", ',"signal":"SELL","note":[]'),
        f' {make_line(extra_fields=',"signal":null')}\r',
    ]
    invalid_timestamps = [
        "2026-02-29T00:00:00",
        "2026-03-01T24:00:00",
        "2026-03-01T00:00:60",
        "0000-01-01T00:00:00",
    ]
    invalid_timestamps += [
        "2026-03-01 00:00:00",
        "2026-03-01T00:00:00+00:00",
        "2026-03-01T00:00:00.1234567",
    ]
    invalid = [make_line(f'"{ts}"') for ts in invalid_timestamps] + [
        make_line('"2026-03-01T00:00:00\\n"'),
        make_line("1"),
    ]
    invalid += [
        make_line(cash=cash) for cash in ('"1"', "true", "null", "NaN", "1e999", "[1]")
    ]
    invalid += [
        make_line(extra_fields=f',"signal":{signal}')
        for signal in ('"buy"', '""', "1", "false")
    ]
    invalid += ["", "null", make_line()[:-1], make_line() * 2, f"[{make_line()}]"]
    lines_df = make_dataframe(
        spark, "portfolio_archive", [(1, *row) for row in enumerate(valid + invalid)]
    )
    for row in archives.PORTFOLIO_LINE_SCHEMA.parse(lines_df).collect():
        line = (valid + invalid)[row.line_no]
        assert (row.reason is None) == (line in valid), line
        assert (row.timestamp is None) == (row.atr is None) == (row.raw_line == line)


@pytest.mark.parametrize("places", [0, 4, 6])
def test_round_exact_matches_python_round(spark, places):
    rng = random.Random(places)
    midpoints = [
        (rng.randrange(10 ** rng.randrange(1, 17)) + 0.5) / 10**places
        for _ in range(5000)
    ]
    values = [
        math.nextafter(midpoint, midpoint + step)
        for midpoint in midpoints
        for step in (-1, 0, 1)
    ]
    values += [-value for value in values] + [
        2.00005,
        1.00005,
        1 / 128,
        5e-324,
        1e308,
        math.inf,
    ]
    rounded_df = spark.createDataFrame(pa.table({"x": values})).select(
        "x", round_exact("x", places)
    )
    assert [
        (x, actual) for x, actual in rounded_df.collect() if actual != round(x, places)
    ] == []


@pytest.mark.parametrize(
    "text", ["2026-03-29T02:33:07.000001", "1969-12-31T23:58:59.999999"]
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, text):
    ts = lit(text).cast("timestamp_ntz")
    dt = datetime.fromisoformat(text)
    utc_ts = clock.as_utc(ts)
    window_start = clock.floor_to_minutes(ts, 5)
    expected_start = dt.replace(minute=dt.minute // 5 * 5, second=0, microsecond=0)
    assert_rows_equal(
        spark.range(1).select(
            utc_ts,
            clock.to_utc_date(utc_ts),
            window_start,
            clock.seconds_between(window_start, ts),
        ),
        [
            (
                dt.replace(tzinfo=UTC),
                dt.date(),
                expected_start,
                (dt - expected_start).total_seconds(),
            )
        ],
    )
