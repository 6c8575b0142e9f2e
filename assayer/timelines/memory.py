"""Resume a timeline incrementally from the state saved by the previous run."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    min_by,
    posexplode,
    reverse,
    sort_array,
    struct,
)

from assayer.timelines.scans import highest, total
from assayer.timelines.timeline import ARRIVAL_ORDER, TIME_ORDER, Timeline

HISTORY_STATE_SCHEMA = (
    "seen bigint, last_seq bigint, last_ts timestamp_ntz, recent array<double>"
)


@dataclass(frozen=True)
class HistoryState:
    """Defines the state persisted for each series between runs.

    A state row has the columns of `HISTORY_STATE_SCHEMA`: the number of rows processed, the last
    row's seq and ts, and the most recent values, oldest first.

    Attributes:
        value: the column whose values are retained.
        length: the maximum number of values to retain.
        reach: the lookback, i.e. how many retained values a new row needs.
        per: additional key columns within a series.
        carried: additional columns persisted from the last row.
    """

    value: str
    length: int
    reach: int
    per: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()

    def resume_by_time(
        self, state_df: DataFrame, new_df: DataFrame, polls_df: DataFrame
    ) -> Timeline:
        """Return the saved history followed by the deduplicated new rows, ordered by (ts, seq).

        `is_new` flags the new rows. `polls_df` is the source of `new_df`, used only for sizing.
        """
        return self._resume(state_df, new_df, polls_df, TIME_ORDER).distinct()

    def resume_by_arrival(
        self, state_df: DataFrame, new_df: DataFrame, polls_df: DataFrame
    ) -> Timeline:
        """Like `resume_by_time`, but order by seq and drop duplicate and out-of-order rows."""
        in_order = (
            self._resume(state_df, new_df, polls_df, ARRIVAL_ORDER)
            .without_piles()
            .dealt()
            .running(seen_seq=highest("seq").before(), seen_ts=highest("ts"))
            .where("(seen_seq IS NULL OR seq > seen_seq) AND ts = seen_ts")
        )
        result = in_order.with_rows(in_order.rows.drop("seen_seq", "seen_ts")).pinned()
        # Partition the checkpointed split keys like the unsplit ones, so those avoid a reshuffle.
        return (
            result.with_long_keys(result.long_keys().dealt().rows)
            if result.is_cut
            else result
        )

    def updated(
        self, state_df: DataFrame, timeline: Timeline, how: str = "full"
    ) -> DataFrame:
        """Return the state merged with the timeline's new rows; `how` is the join type."""
        latest_df = (
            timeline.where("is_new").running(seen=total(lit(1))).last(self.length)
        )
        last_row_cols = {
            "last_seq": "seq",
            "last_ts": "ts",
            **{name: name for name in self.carried},
        }
        delta_struct = struct(
            F.max("seen").alias("seen"),
            sort_array(collect_list(struct("age", self.value)), asc=False).alias(
                "rows"
            ),
            *(
                min_by(source, "age").alias(name)
                for name, source in last_row_cols.items()
            ),
        )
        delta_df = latest_df.groupBy(*timeline.keys).agg(delta_struct.alias("added"))
        recent = concat(
            _coalesce_to_empty_array("recent"),
            _coalesce_to_empty_array(f"added.rows.{self.value}"),
        )
        state_cols = {
            "seen": coalesce("seen", lit(0)) + coalesce("added.seen", lit(0)),
            "recent": reverse(F.slice(reverse(recent), 1, self.length)),
            **{name: coalesce(f"added.{name}", name) for name in last_row_cols},
        }
        return (
            state_df.join(delta_df, list(timeline.keys), how)
            .withColumns(state_cols)
            .drop("added")
        )

    def _resume(
        self,
        state_df: DataFrame,
        new_df: DataFrame,
        polls_df: DataFrame,
        order: tuple[str, ...],
    ) -> Timeline:
        lookback_values = F.slice(reverse("recent"), 1, self.reach)
        history_df = state_df.select(
            "*", posexplode(lookback_values).alias("age", self.value)
        ).select(
            "series_id",
            *self.per,
            lit(False).alias("is_new"),
            col("last_ts").alias("ts"),
            (col("last_seq") - col("age")).alias("seq"),
            self.value,
            *self.carried,
        )
        new_df, polls_df = (
            df.withColumn("is_new", lit(True)) for df in (new_df, polls_df)
        )
        combined_df = new_df.unionByName(history_df, allowMissingColumns=True)
        timeline = Timeline.of(
            combined_df, order=("is_new", *order), measured_on=polls_df
        )
        return timeline.sized_by(polls_df).per(*self.per)


def _coalesce_to_empty_array(array_col: str) -> Column:
    return coalesce(array_col, array())
