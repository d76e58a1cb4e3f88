"""Sliding, closing and session windows over a stream of silver readings.

Each job stores partial aggregates, never readings.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, try_divide, unix_micros

from thermocline.functions.readings import finite_or_null, is_error
from thermocline.functions.times import (
    HOUR,
    MAX_READING_GAP,
    MINUTE,
    elapsed_micros,
    truncate,
    utc_day,
    utc_hour,
)
from thermocline.operators.folds import (
    Aggregators,
    Max,
    Min,
    Sum,
    merge_partials,
    aggregate_rows,
)
from thermocline.operators.rows import require
from thermocline.plans.gold import MEAN_COLUMNS, METRICS, flag_overheating
from thermocline.schema import GOLD_KEY
from thermocline.session import materialize
from thermocline.sources.lake import Lake
from thermocline.sources.table import Table
from thermocline.streaming.job import StreamJob


class _DailyAggregationJob(StreamJob):
    """A job whose whole state is one table of partial aggregates, which each batch amends."""

    partials: Table

    @abstractmethod
    def summarise(self, readings: DataFrame) -> DataFrame:
        """Reduce readings to partial aggregates."""

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Unite the partial aggregates that belong together, within their day."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return require(stream, "timestamp")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.amend_once(self.partials, self.summarise(batch), batch_id)


class SlidingMetrics(_DailyAggregationJob):
    """Each machine's last hour, every quarter of an hour.

    Quarter hours are what is stored. A window is the sum of four, so a reading is aggregated and
    written once instead of once for every window that holds it.
    """

    name = "sliding_metrics"

    def __init__(self, lake: Lake, length: int = HOUR, slide: int = 15 * MINUTE):
        if length % slide:
            raise ValueError("A window's length must be a multiple of its slide")
        super().__init__(lake)
        self.length, self.slide = length, slide
        self.partials = lake.table("sliding_panes", day_of="pane", resolve=self.merge)
        temperature = finite_or_null("temperature_celsius")
        self.folds = {
            **_build_count_aggregates(),
            **_build_mean_aggregates("avg_temp", temperature),
            "max_temp": Max(temperature),
        }

    def summarise(self, readings: DataFrame) -> DataFrame:
        pane = truncate("timestamp", self.slide).alias("pane")
        return readings.groupBy("machine_id", pane).agg(*aggregate_rows(self.folds))

    def merge(self, partials: DataFrame) -> DataFrame:
        # The calendar bounds a machine's day of panes. Kept in one task, they are summed into
        # windows before the next shuffle instead of entering it once per window.
        days = partials.withColumn("day", utc_day("pane")).repartition(
            "machine_id", "day"
        )
        return (
            days.groupBy("machine_id", "day", "pane")
            .agg(*merge_partials(self.folds))
            .drop("day")
        )

    def result(self) -> DataFrame:
        window = F.window(
            "pane", f"{self.length} microseconds", f"{self.slide} microseconds"
        )
        windows = (
            self.partials.read()
            .groupBy("machine_id", window)
            .agg(*merge_partials(self.folds))
        )
        return windows.select(
            "machine_id",
            col("window.start").alias("window_start"),
            "reading_count",
            "error_count",
            (col("error_count") / col("reading_count")).alias("error_share"),
            _compute_mean("avg_temp").alias("avg_temp"),
            "max_temp",
        )


class OperatingRunSessionizer(_DailyAggregationJob):
    """Each machine's operating runs, separated by more than ``max_gap`` of silence.

    Runs are stored cut at midnight, so a late reading amends its own day however long the run
    that it extends or unites. They are joined up again on reading.
    """

    name = "run_sessions"

    def __init__(self, lake: Lake, max_gap: int = MAX_READING_GAP):
        super().__init__(lake)
        self.max_gap = max_gap
        self.partials = lake.table(
            "daily_runs", day_of="started_at", resolve=self.merge
        )
        self.folds = {
            "started_at": Min(col("timestamp")),
            "ended_at": Max(col("timestamp")),
            **_build_count_aggregates(),
            "max_temp": Max(col("temperature_celsius")),
        }

    def summarise(self, readings: DataFrame) -> DataFrame:
        # No run can end inside a period as short as the gap. One row per period therefore loses
        # nothing, and bounds the windows below by the calendar instead of by the rate of readings.
        periods = readings.groupBy(
            "machine_id", utc_day(), truncate("timestamp", self.max_gap)
        )
        return self.merge(
            periods.agg(*aggregate_rows(self.folds)).select("machine_id", *self.folds)
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return self._join_up(partials.withColumn("day", utc_day("started_at")), "day")

    def result(self) -> DataFrame:
        return self._join_up(self.partials.read())

    def _join_up(self, pieces: DataFrame, *within: str) -> DataFrame:
        in_order = Window.partitionBy("machine_id", *within).orderBy("started_at")
        reached = F.max("ended_at").over(
            in_order.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts = ~(elapsed_micros(reached, "started_at") <= self.max_gap).eqNullSafe(
            True
        )
        return (
            pieces.withColumn("starts", starts)
            .withColumn("run", count_if("starts").over(in_order))
            .groupBy("machine_id", *within, "run")
            .agg(*merge_partials(self.folds))
            .drop(*within, "run")
        )


class FinalizedHourlyMetrics(StreamJob):
    """Publish each machine-hour once, after a grace period, and divert what comes later.

    The clock is the newest ``ingested_at`` seen. A watermark on the readings' own time would let
    one machine with a clock in the future close every hour of the fleet.
    """

    name = "closed_hours"
    _END_OF_TIME = 2**63 - 1

    def __init__(self, lake: Lake, grace: int = 6 * HOUR):
        super().__init__(lake)
        self.grace = grace
        self.closed = lake.table("closed_hours", day_of="hour")
        self.open = lake.table("open_hours")
        self.diverted = lake.table("diverted_readings", day_of="ingested_at")
        self.folds = _build_count_aggregates() | {
            "max_temp": Max(col("temperature_celsius"))
        }
        for name, measure in MEAN_COLUMNS.items():
            self.folds |= _build_mean_aggregates(name, col(measure))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The open hours are written last, so a repeated batch starts from the same state.
        if self.has_applied(self.open, batch_id):
            return
        ingested = unix_micros("ingested_at")
        closing = self._closing(utc_hour())
        clock = self._clock()
        # Should rows come out of order, an hour that is already published still stays as it is.
        in_time = ingested.between(unix_micros("timestamp"), closing) & (
            closing >= clock
        )
        self.append_once(
            self.diverted, batch.where(~in_time.eqNullSafe(True)), batch_id
        )

        accepted = batch.where(in_time).groupBy("machine_id", utc_hour().alias("hour"))
        fresh = accepted.agg(*aggregate_rows(self.folds))
        self.open.create(fresh.schema)
        both = self._open_at(clock).unionByName(fresh)
        hours = materialize(both.groupBy(*GOLD_KEY).agg(*merge_partials(self.folds)))

        (clock,) = batch.agg(greatest(F.max(ingested), lit(clock))).first()
        is_closed = self._closing(col("hour")) < clock
        self.append_once(self.closed, self._metrics(hours.where(is_closed)), batch_id)
        self.open.overwrite(
            hours.where(~is_closed), {**self.marks(batch_id), "clock": clock}
        )

    def finish(self) -> None:
        """Declare the end of the stream, which closes every open hour."""
        if self.open.exists() and not self.closed.mark("finished"):
            self.closed.append(self._metrics(self.open.read()), {"finished": 1})

    def result(self) -> DataFrame:
        return self.closed.read()

    def _clock(self) -> int:
        if self.closed.mark("finished"):
            return self._END_OF_TIME
        clock = self.open.mark("clock")
        return -self._END_OF_TIME if clock is None else clock

    def _open_at(self, clock: int) -> DataFrame:
        return self.open.read().where(self._closing(col("hour")) >= clock)

    def _closing(self, hour: Column) -> Column:
        return unix_micros(hour) + HOUR + self.grace

    def _metrics(self, hours: DataFrame) -> DataFrame:
        metrics = hours.withColumns(
            {name: _compute_mean(name) for name in MEAN_COLUMNS}
        )
        return self.closed.arrange(
            flag_overheating(metrics.select(*GOLD_KEY, *METRICS))
        )


def _build_count_aggregates() -> Aggregators:
    return {"reading_count": Sum(lit(1)), "error_count": Sum(is_error().cast("int"))}


def _build_mean_aggregates(name: str, value: Column) -> Aggregators:
    return {
        f"{name}_sum": Sum(value),
        f"{name}_count": Sum(value.isNotNull().cast("int")),
    }


def _compute_mean(name: str) -> Column:
    return try_divide(f"{name}_sum", f"{name}_count")
