"""Parameters for the breakout strategy and its exit rules."""

import math
from dataclasses import dataclass, replace

# Number of prices a tracker retains, which caps the window length of every indicator.
HISTORY_LIMIT = 100

# Values this close to a threshold are treated as equal to it, so rounding cannot flip a decision.
TOLERANCE = 1e-6

NEUTRAL_RSI = 50.0

BUY = "BUY"
SELL = "SELL"


@dataclass(frozen=True)
class Strategy:
    """Breakout signal parameters and default account settings.

    Attributes:
        atr_period: number of price changes used for the average true range (ATR) and the
            relative strength index (RSI).
        lookback: number of prices in the breakout channel.
        rsi_long: a BUY requires an RSI above this threshold.
        rsi_short: a SELL requires an RSI below this threshold.
        risk: fraction of cash risked on an adverse move of one ATR.
        opening_cash: initial cash balance in dollars.
        opening_units: initial position in units of the asset.
        fixed_rsi: constant that overrides the computed RSI.
        channel_includes_current: whether the channel includes the current price.
    """

    atr_period: int = 14
    lookback: int = 8
    rsi_long: float = 60.0
    rsi_short: float = 40.0
    risk: float = 0.005
    opening_cash: float = 5000.0
    opening_units: float = 50.0
    fixed_rsi: float | None = None
    channel_includes_current: bool = False

    def __post_init__(self) -> None:
        errors = [
            f"{name} must be from 1 to {HISTORY_LIMIT - 1}, not {getattr(self, name)}"
            for name in ("atr_period", "lookback")
            if getattr(self, name) not in range(1, HISTORY_LIMIT)
        ] + [
            f"{name} must be finite, not {getattr(self, name)}"
            for name in (
                "rsi_long",
                "rsi_short",
                "risk",
                "opening_cash",
                "opening_units",
            )
            if not math.isfinite(getattr(self, name))
        ]
        if errors:
            raise ValueError("; ".join(errors))

    @property
    def warmup(self) -> int:
        """Number of preceding prices required to compute a signal."""
        return max(self.atr_period, self.lookback)

    def watch_only(self) -> "Strategy":
        """Return a variant that tracks volatility and portfolio value but never trades.

        The RSI is fixed at neutral, and a price cannot break out of a channel that includes it.
        """
        return replace(self, fixed_rsi=NEUTRAL_RSI, channel_includes_current=True)


@dataclass(frozen=True)
class ExitRule:
    """Thresholds for closing a position, as multiples of the ATR at entry.

    Attributes:
        stop: stop-loss distance.
        target: take-profit distance; infinity disables it.
        trail_start: gain that activates the trailing stop; infinity disables it.
        trail_distance: distance between the trailing stop and the peak gain.
    """

    stop: float = 1.0
    target: float = 3.0
    trail_start: float = 1.5
    trail_distance: float = 1.0

    def __post_init__(self) -> None:
        for name, distance in vars(self).items():
            if not distance > TOLERANCE:
                raise ValueError(f"{name} must be above 0, not {distance}")


BREAKOUT = Strategy()

ALL_EXITS = ExitRule()
BRACKET = ExitRule(trail_start=math.inf)
TRAILING_STOP = ExitRule(target=math.inf)
