"""Predict whether a breakout signal will continue, based on the asset and its price history."""

from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lag, lead, lit, ln, signum, when

from assayer.functions.joins import lookup_join
from assayer.functions.numeric import finite_or_default
from assayer.functions.trading import signal_direction
from assayer.models.linear import LinearModel, fit_logistic
from assayer.models.records import load_record, save_record
from assayer.operators.indicators import with_signal_columns
from assayer.operators.ticks import get_finite_ticks, with_asset
from assayer.sources.scratch import checkpointed
from assayer.strategy import BREAKOUT, NEUTRAL_RSI, Strategy
from assayer.timelines import total

FEATURES = ("asset_odds", "strength", "jump", "steadiness", "persistence")

# Number of ticks after a signal at which its outcome is labelled.
HORIZON = 14

# Number of neutral pseudo-observations used to smooth rates.
_PRIOR_WEIGHT = 30


@dataclass(frozen=True)
class SuccessModel:
    """A logistic model over `FEATURES`, with a lookup of each asset's training log odds of a win."""

    linear: LinearModel
    asset_odds: DataFrame

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the predicted win `probability` to `build_examples` output."""
        with_odds_df = _with_asset_odds(df, self.asset_odds)
        return with_odds_df.withColumn("probability", self.linear.probability())

    def save(self, path: str) -> None:
        """Write the weights as JSON and the asset odds as Parquet to a new directory."""
        save_record(self.asset_odds.sparkSession, self.linear, f"{path}/weights")
        self.asset_odds.write.parquet(f"{path}/asset_odds")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuccessModel":
        """Load a model written by `save`."""
        linear = load_record(spark, LinearModel, f"{path}/weights")
        return cls(linear, spark.read.parquet(f"{path}/asset_odds"))


@dataclass(frozen=True)
class SuccessReport:
    """Test set metrics and the baseline hit rate. Undefined metrics are None.

    Attributes:
        favoured_hit_rate: the hit rate of signals with a predicted probability above 0.5.
    """

    test_examples: int
    hit_rate: float | None
    favoured_hit_rate: float | None
    area_under_roc: float | None


def build_examples(
    ticks: DataFrame, feeds: DataFrame, strategy: Strategy = BREAKOUT
) -> DataFrame:
    """Return each signal's features, with `won` and `judged_at` set once `HORIZON` ticks follow it.

    `strength` is the RSI's distance from neutral, `jump` is the last move's share of the period's
    total movement, and `steadiness` is the net fraction of the period's moves in the signal's
    direction. `persistence` measures how often the series' moves have so far repeated the direction
    of the previous move.
    """
    period = strategy.atr_period
    side = signal_direction("signal")

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        direction = signum("change")
        return with_signal_columns(df, window, strategy).withColumns(
            {
                "net_heading": F.sum(direction).over(window.rowsBetween(1 - period, 0)),
                "repeats": direction * lag(direction).over(window),
                "judged_price": lead("price", HORIZON).over(window),
                "judged_at": lead("ts", HORIZON).over(window),
            }
        )

    signals = (
        get_finite_ticks(ticks)
        .sliding(add_window_columns, before=max(strategy.warmup, 2), after=HORIZON)
        .running(net_repeats=total("repeats"), all_ticks=total(lit(1)))
        .where("signal IS NOT NULL")
    )
    features = {
        "strength": F.abs(col("rsi") / NEUTRAL_RSI - 1),
        "jump": F.abs("change") / col("atr") / period,
        "steadiness": side * col("net_heading") / period,
        "persistence": col("net_repeats") / (col("all_ticks") + _PRIOR_WEIGHT),
    }
    return with_asset(signals, feeds).rows.select(
        *("series_id", "seq", "ts", "signal", "asset", "judged_at"),
        (side * (col("judged_price") - col("price")) > 0).alias("won"),
        *(
            finite_or_default(feature, 0.0).alias(name)
            for name, feature in features.items()
        ),
    )


def fit(train_df: DataFrame) -> SuccessModel:
    """Fit the model to labelled rows from `build_examples`."""
    wins, losses = (
        count_if(col("won") == won) + _PRIOR_WEIGHT / 2 for won in (True, False)
    )
    odds_df = checkpointed(
        train_df.groupBy("asset").agg(ln(wins / losses).alias("asset_odds"))
    )
    return SuccessModel(
        fit_logistic(_with_asset_odds(train_df, odds_df), FEATURES, col("won")), odds_df
    )


def report(predictions: DataFrame) -> SuccessReport:
    """Compute hit rates and ROC AUC from predictions on labelled examples."""
    scored_df = predictions.select(
        "probability", col("won").cast("double").alias("label")
    )
    favoured_label = when(col("probability") > 0.5, col("label"))
    count, hit_rate, favoured_hit_rate = scored_df.agg(
        F.count("*"), avg("label"), avg(favoured_label)
    ).first()
    auc = None
    if count and 0 < hit_rate < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored_df
        )
    return SuccessReport(count, hit_rate, favoured_hit_rate, auc)


def _with_asset_odds(df: DataFrame, odds_df: DataFrame) -> DataFrame:
    """Join each asset's log odds, imputing the mean for assets not seen in training."""
    mean_odds = odds_df.agg(F.round(avg("asset_odds"), 9)).first()[0] or 0.0
    return lookup_join(df, odds_df, ["asset"], "left").fillna(mean_odds, ["asset_odds"])
