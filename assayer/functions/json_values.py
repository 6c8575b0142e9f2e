"""Strict JSON parsing using Spark's variant type.

Parsing with a struct schema returns null for a missing key, a JSON null and a type mismatch alike.
A variant distinguishes the three: only a missing key is SQL null.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from assayer.functions.columns import ColumnOrName
from assayer.session import ALLOW_DUPLICATE_KEYS_SETTING

# By default Spark also accepts single quotes and unquoted NaN and infinity literals.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# JSON type names, keyed by the first three letters of the variant's SQL type name.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into `output_col` for use with `member`; null unless it is one JSON value.

    Spark's parser stops after the first value and would accept two concatenated lines. The text is
    therefore wrapped in an array with its own hash as a trailing sentinel, which the parser only
    reads as the second element if the text is exactly one complete value.

    For duplicate keys, the last value wins. Spark only supports this through a session setting,
    which `session.prepare` enables.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) != "true":
        raise RuntimeError(
            f"set {ALLOW_DUPLICATE_KEYS_SETTING}, or call assayer.session.prepare(spark)"
        )
    sentinel = xxhash64(input_col)
    wrapped_json = concat(
        lit("["), input_col, lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = try_variant_get(output_col, "$[1]", "long") == sentinel
    parsed_df = df.withColumn(
        output_col, from_json(wrapped_json, "variant", _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(output_col, when(is_single_value, col(output_col)))


def member(document: ColumnOrName, *keys: str) -> Column:
    """Return the variant at this exact key path, or the root if no keys; null if missing."""
    return try_variant_get(
        document, "$[0]" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def object_to_map(value: ColumnOrName) -> Column:
    """Convert a JSON object to a map of variants; null if the value is not an object."""
    return try_variant_get(value, "$", "map<string, variant>")


def is_object(value: ColumnOrName) -> Column:
    """Return whether the value is a JSON object; false if it is missing."""
    return object_to_map(value).isNotNull()


def json_type(value: ColumnOrName) -> Column:
    """Return "object", "array", "string", "number", "boolean" or "null"; SQL null if missing."""
    type_names = create_map(
        *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return try_element_at(type_names, substring(schema_of_variant(value), 1, 3))


def coerce_number(value: ColumnOrName) -> Column:
    """Coerce a number, boolean or decimal string to a finite double; null for anything else.

    The regex rejects Java-specific number formats such as "1d" and "0x1p3".
    """
    has_valid_format = coalesce(strict_string(value).rlike(_DECIMAL_PATTERN), lit(True))
    return when(has_valid_format, _to_finite_double(value))


def strict_number(value: ColumnOrName) -> Column:
    """Return a JSON number as a finite double; null for anything else."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), _to_finite_double(value)
    )


def strict_string(value: ColumnOrName) -> Column:
    """Return the value of a JSON string; null for anything else."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def _to_finite_double(value: ColumnOrName) -> Column:
    number = try_variant_get(value, "$", "double")
    return when(F.abs(number) < math.inf, number)
