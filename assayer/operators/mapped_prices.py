"""Extract labelled prices from quote and index responses using a caller-supplied mapping."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from assayer.formats import IndexRate, QuoteEntry
from assayer.functions import json_values as json
from assayer.functions.columns import explode_cases
from assayer.functions.frames import union_all
from assayer.operators import index_prices, quotes

PriceMapping = Mapping[str, QuoteEntry | IndexRate]

_POLL_KEY_COLUMNS = ("series_id", "seq", "ts")


def extract_mapped_prices(
    quote_polls: DataFrame, index_polls: DataFrame, mapping: PriceMapping
) -> DataFrame:
    """Return one row per label and deduplicated poll of its source type, with price and state.

    The state is read, absent (an ok quote poll lacks the entry) or failed. Only mapped entries can
    cause a quote poll to fail. Each body is parsed once, regardless of the number of labels.
    """
    if not mapping:
        raise ValueError("the mapping has no label")
    column_names = {label: f"value_{i}" for i, label in enumerate(mapping)}
    quote_entries = {
        label: source
        for label, source in mapping.items()
        if isinstance(source, QuoteEntry)
    }
    index_rates = {
        label: source
        for label, source in mapping.items()
        if isinstance(source, IndexRate)
    }

    def unpivot_by_label(
        decoded_df: DataFrame, sources: PriceMapping, missing_state: Column
    ) -> DataFrame:
        cases = {
            label: {
                "state": when(isnotnull(column_names[label]), "read").otherwise(
                    missing_state
                ),
                "price": coalesce(
                    col(column_names[label]) / source.divisor,
                    lit(float(source.fallback_price)),
                ),
            }
            for label, source in sources.items()
        }
        return decoded_df.distinct().select(
            *_POLL_KEY_COLUMNS, explode_cases("label", cases)
        )

    price_dfs = []
    if quote_entries:
        decoded_df = quotes.decode(
            quote_polls,
            {
                column_names[label]: source.key
                for label, source in quote_entries.items()
            },
        )
        missing_state = when(col("outcome") == "ok", "absent").otherwise("failed")
        price_dfs.append(unpivot_by_label(decoded_df, quote_entries, missing_state))
    if index_rates:
        rate_columns = (
            index_prices.extract_valid_rate(source).alias(column_names[label])
            for label, source in index_rates.items()
        )
        decoded_df = json.with_parsed_json(index_polls, "body", "document").select(
            *_POLL_KEY_COLUMNS, *rate_columns
        )
        price_dfs.append(unpivot_by_label(decoded_df, index_rates, lit("failed")))
    return union_all(price_dfs).select("label", *_POLL_KEY_COLUMNS, "state", "price")
