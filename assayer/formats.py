"""Configuration for extracting prices from provider responses."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class QuoteKeys:
    """The JSON key that holds each asset's price in a quote response."""

    kvt_key: str = "velocity-token"
    kau_key: str = "gold-token"
    kag_key: str = "silver-token"
    c1usd_key: str = "dollar-token"

    @property
    def entries(self) -> dict[str, str]:
        """Mapping of asset name to JSON key."""
        return {name.removesuffix("_key"): key for name, key in vars(self).items()}


@dataclass(frozen=True)
class IndexRate:
    """Conversion of an index response to a price; by default, from per troy ounce to per gram.

    Attributes:
        rate_path: dot-separated JSON path to the rate.
        divisor: the value the rate is divided by.
        fallback_price: the price used when a poll fails; the divisor is not applied to it.
    """

    rate_path: str = "bpi.USD.rate_float"
    divisor: float = 31.1035
    fallback_price: float = 155.14

    def __post_init__(self) -> None:
        _validate_conversion(self.divisor, self.fallback_price)


@dataclass(frozen=True)
class QuoteEntry:
    """Conversion of one quote response entry's `usd` field to a price, as in `IndexRate`."""

    key: str
    divisor: float = 1.0
    fallback_price: float = 0.0

    def __post_init__(self) -> None:
        _validate_conversion(self.divisor, self.fallback_price)


def _validate_conversion(divisor: float, fallback_price: float) -> None:
    if not divisor or not math.isfinite(divisor):
        raise ValueError(f"divisor must be finite and not 0, not {divisor}")
    if not math.isfinite(fallback_price):
        raise ValueError(f"fallback_price must be finite, not {fallback_price}")


TOKEN_KEYS = QuoteKeys()
GOLD_PER_GRAM = IndexRate()
