"""Streaming overheat alerts, debounced per machine to suppress repeats."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, when
from pyspark.sql.types import StructType

from thermocline.functions.readings import is_hot
from thermocline.functions.times import DAY, HOUR, elapsed_micros
from thermocline.operators.debounce import debounce
from thermocline.operators.rows import deduplicate_by_key, require, with_epoch_micros
from thermocline.operators.skew import skew_aware_join
from thermocline.schema import KEY
from thermocline.session import materialize
from thermocline.sources.lake import Lake
from thermocline.sources.table import Table
from thermocline.streaming.job import StreamJob

_ALERT_KEY = ("machine_id", "alert_at")
_ALERT_SCHEMA = (
    "machine_id string, alert_at timestamp, temperature_celsius double, suppressed_count long, "
    "peak_temp double, revision long"
)


def raise_alerts(hot_df: DataFrame, quiet_period: int = HOUR) -> DataFrame:
    """Return one alert per machine and quiet period, with its suppressed count and peak value."""
    return debounce(
        with_epoch_micros(hot_df),
        ["machine_id"],
        "micros",
        "temperature_celsius",
        quiet_period,
    ).select(
        "machine_id",
        timestamp_micros("micros").alias("alert_at"),
        "temperature_celsius",
        (col("size") - 1).alias("suppressed_count"),
        col("peak").alias("peak_temp"),
    )


class OverheatAlerts(StreamJob):
    """Incrementally maintain the overheat alerts table.

    A late reading can shift an alert and those after it, so the hot readings are persisted too.
    Each micro-batch recomputes only the affected machines, starting from the alert that could cover
    their earliest new reading, and writes only the alerts that changed.
    """

    name = "overheat_alerts"

    def __init__(self, lake: Lake, quiet_period: int = HOUR):
        if not 0 < quiet_period <= DAY:
            raise ValueError("The quiet period must be positive and at most one day")
        super().__init__(lake)
        self.quiet = quiet_period
        self.hot = lake.table("hot_readings", day_of="timestamp")
        self.alerts = lake.table(
            "alerts", day_of="alert_at", resolve=_get_latest_alerts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            require(stream_df, "timestamp")
            .where(is_hot())
            .select(*KEY, "temperature_celsius")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_applied(self.alerts, batch_id):
            return
        self.append_once(self.hot, self.hot.arrange(batch_df), batch_id)
        self.alerts.create(StructType.fromDDL(_ALERT_SCHEMA))
        earliest_df = materialize(
            batch_df.groupBy("machine_id").agg(F.min("timestamp").alias("since"))
        )
        affected_days = self.hot.days_in(
            earliest_df.withColumnRenamed("since", "timestamp")
        )
        if not affected_days:
            return
        first_day = _add_days(min(affected_days), -1)

        def filter_affected_alerts(alerts_df: DataFrame) -> DataFrame:
            joined_df = skew_aware_join(alerts_df, earliest_df, ["machine_id"])
            return joined_df.where(
                elapsed_micros("alert_at", "since") < self.quiet
            ).drop("since")

        existing_df = self.alerts.read(
            _list_partitions_since(self.alerts, first_day), only=filter_affected_alerts
        )
        existing_df = materialize(existing_df.drop("revision"))
        start_times_df = earliest_df.union(existing_df.select("machine_id", "alert_at"))
        start_times_df = materialize(
            start_times_df.groupBy("machine_id").agg(F.min("since").alias("since"))
        )
        hot_df = skew_aware_join(
            self.hot.read(_list_partitions_since(self.hot, first_day)),
            start_times_df,
            ["machine_id"],
        )
        recomputed_df = raise_alerts(
            hot_df.where(col("timestamp") >= col("since")), self.quiet
        )
        changes_df = _diff_alerts(existing_df, recomputed_df).withColumn(
            "revision", lit(batch_id).cast("long")
        )
        self.alerts.amend(changes_df, self.marks(batch_id))

    def result(self) -> DataFrame:
        return self.alerts.read().drop("revision")


def _diff_alerts(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return new and updated alerts, plus a tombstone with null metrics for each deleted alert."""
    combined_df = existing_df.withColumn("is_fresh", lit(False)).union(
        recomputed_df.withColumn("is_fresh", lit(True))
    )
    metrics = struct(*recomputed_df.drop(*_ALERT_KEY).columns)
    comparison_df = combined_df.groupBy(*_ALERT_KEY).agg(
        F.max(when(~col("is_fresh"), metrics)).alias("old"),
        F.max(when(col("is_fresh"), metrics)).alias("new"),
    )
    return comparison_df.where(~col("old").eqNullSafe(col("new"))).select(
        *_ALERT_KEY, "new.*"
    )


def _get_latest_alerts(versions: DataFrame) -> DataFrame:
    return require(
        deduplicate_by_key(versions, _ALERT_KEY, ["revision"]), "suppressed_count"
    )


def _list_partitions_since(table: Table, first_day: str) -> list[str]:
    return [day for day in table.day_folders() if day >= first_day]


def _add_days(day: str, num_days: int) -> str:
    # Unlike ``datetime.date``, NumPy supports year 0, which an unset device clock can produce.
    return str(np.datetime64(day) + num_days)
