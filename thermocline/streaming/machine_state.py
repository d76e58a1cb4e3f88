"""Track the latest known state of every machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from thermocline.functions.readings import is_error
from thermocline.functions.times import HOUR, elapsed_micros
from thermocline.operators.rows import deduplicate_by_key
from thermocline.schema import VALUES
from thermocline.sources.lake import Lake
from thermocline.streaming.job import StreamJob


class MachineState(StreamJob):
    """Track each machine's latest reading, last error, reading count and inactivity flag.

    State is bounded at one row per machine, so it is kept in Spark's state store.
    Each micro-batch writes only the machines it updated.

    Future-dated readings are ignored; otherwise one bad timestamp could stay the latest for years.
    """

    name = "machine_state"
    output_mode = "update"

    def __init__(self, lake: Lake, inactivity_timeout: int = 6 * HOUR):
        super().__init__(lake)
        self.silent_after = inactivity_timeout
        self.states = lake.table("machine_state", resolve=_get_latest_states)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = col("timestamp")
        return (
            stream_df.where(event_time <= col("ingested_at"))
            .groupBy("machine_id")
            .agg(
                F.max(struct(event_time.alias("last_seen"), *VALUES)).alias("latest"),
                F.max(when(is_error(), event_time)).alias("last_error_at"),
                count("*").alias("reading_count"),
            )
            .select("machine_id", "latest.*", "last_error_at", "reading_count")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write retried batches too, because Spark only commits state once the batch is consumed.
        self.states.amend(batch_df)

    def result(self) -> DataFrame:
        states_df = self.states.read()
        max_last_seen = states_df.agg(F.max("last_seen")).scalar()
        return states_df.withColumn(
            "silent", elapsed_micros("last_seen", max_last_seen) > self.silent_after
        )


def _get_latest_states(versions: DataFrame) -> DataFrame:
    """Return the latest state per machine, ordering by ``reading_count`` as it only increases."""
    return deduplicate_by_key(versions, ["machine_id"], ["reading_count"])
