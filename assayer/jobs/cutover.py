"""Migrate from single-machine trackers without losing balances or repeating the warm-up."""

from pyspark.sql import DataFrame, SparkSession

from assayer.formats import GOLD_PER_GRAM, IndexRate
from assayer.operators import cutover
from assayer.operators.index_prices import build_price_timeline
from assayer.operators.ledger import filter_traded_series
from assayer.sources.folders import Folder
from assayer.sources.json_lines import PORTFOLIO_LOG
from assayer.sources.line_files import read_lines
from assayer.sources.tables import read_table
from assayer.strategy import BREAKOUT, Strategy


def take_over(
    spark: SparkSession,
    archive_path: str,
    polls_path: str,
    accounts_path: str,
    feeds_path: str,
    output_folder: str,
    from_files: bool = False,
    strategy: Strategy = BREAKOUT,
    rate: IndexRate = GOLD_PER_GRAM,
) -> DataFrame:
    """Recover each account's state from its legacy log, resume trading and return the new log.

    The first run writes the states to `recovered/` and the logs that cannot be migrated, with
    their rejection reasons, to `refused/`. Every run appends the log for its polls to `log/`.
    """
    lines_df = read_lines(spark, archive_path, "portfolio_archive", from_files)
    accounts_df = read_table(spark, accounts_path, "accounts")
    feeds_df = read_table(spark, feeds_path, "feeds")
    output = Folder(spark, output_folder)
    output.publish(
        "recovered",
        cutover.recover_account_states(lines_df, accounts_df, feeds_df).write.parquet,
    )
    states_df = spark.read.schema(cutover.RECOVERED_STATE_SCHEMA).parquet(
        f"{output_folder}/recovered"
    )
    output.publish(
        "refused",
        cutover.find_rejected_logs(lines_df, accounts_df, states_df).write.parquet,
    )

    polls_df = filter_traded_series(
        read_table(spark, polls_path, "index_polls"), states_df
    )
    log = cutover.resume_portfolio_log(
        states_df, build_price_timeline(polls_df, rate), accounts_df, strategy
    )
    PORTFOLIO_LOG.append(log, f"{output_folder}/log")
    return PORTFOLIO_LOG.read(spark, f"{output_folder}/log")
