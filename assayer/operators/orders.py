"""Size and fill independent orders using the balances supplied in each order row."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from assayer.functions.numeric import is_finite
from assayer.functions.trading import buy_fill, position_size, sell_fill
from assayer.strategy import BUY, SELL

_AMOUNT_COLUMNS = ("qty", "notional", "cash_after", "units_after")


def size_orders(requests: DataFrame) -> DataFrame:
    """Deduplicate orders and add `wanted`, the requested quantity (null for invalid orders)."""
    finite_checks = map(is_finite, ("price", "atr", "cash", "units", "risk"))
    is_valid = reduce(
        and_, finite_checks, col("signal").isin(BUY, SELL) & (col("atr") > 0)
    )
    requested_qty = position_size(col("cash"), col("risk"), col("atr"))
    return requests.distinct().withColumn("wanted", when(is_valid, requested_qty))


def filled(requests: DataFrame) -> DataFrame:
    """Return each distinct order's result (filled, capped or rejected), amounts and new balances."""
    fill_args = [col(name) for name in ("wanted", "price", "cash", "units")]
    fill = when(col("signal") == BUY, buy_fill(*fill_args)).otherwise(
        sell_fill(*fill_args)
    )
    is_accepted = col("wanted").isNotNull() & col("fill.qty").isNotNull()
    result = (
        when(~is_accepted, "rejected")
        .when(col("fill.capped"), "capped")
        .otherwise("filled")
    )
    return (
        size_orders(requests)
        .withColumn("fill", fill)
        .select(
            "account_id",
            "seq",
            result.alias("result"),
            when(is_accepted, col("wanted")).alias("wanted"),
            *(
                when(is_accepted, col("fill")[name]).alias(name)
                for name in _AMOUNT_COLUMNS
            ),
        )
    )
