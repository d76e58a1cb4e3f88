"""Streaming silver and gold updates that match a batch rebuild, regardless of arrival order.

Each micro-batch writes only its deduplicated records and the hours they affect. These changes are
merged with the existing data on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from thermocline.functions.times import from_micros, now, to_micros, utc_hour
from thermocline.operators.daily import reduce_by_day
from thermocline.operators.rows import deduplicate_by_key, with_run_timestamp
from thermocline.operators.skew import KeySet
from thermocline.plans.gold import hourly_metrics
from thermocline.plans.incremental import get_affected_hours
from thermocline.plans.silver import parse_rows_with_machine_id, survivors
from thermocline.schema import BRONZE_SCHEMA, GOLD_KEY, KEY
from thermocline.session import get_tuned_session
from thermocline.sources import files
from thermocline.sources.table import create_file_writer
from thermocline.streaming.job import StreamJob
from thermocline.streaming.landing import bronze_rows


class SilverStream(StreamJob):
    """Apply each micro-batch's upserts and deletes to silver.

    A deduplicated record with a null temperature is a tombstone that deletes its key. Tombstones
    are also kept in a side table and included in later deduplication, so that an older version
    arriving after silver has dropped both the reading and its tombstone cannot restore the reading.
    """

    name = "silver"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.lake.spark
        deduped_df = with_run_timestamp(
            reduce_by_day(parse_rows_with_machine_id(batch_df), survivors),
            "processed_at",
        )
        self.lake.withdrawals.widen(deduped_df.schema)
        # Stage as Parquet: the rows are read several times, and a checkpoint would be much larger.
        with files.temporary_folder(spark) as staging_folder:
            create_file_writer(deduped_df).parquet(staging_folder, mode="append")
            reader = get_tuned_session(
                spark, files.stored_bytes(spark, staging_folder)
            ).read
            deduped_df = reader.schema(deduped_df.schema).parquet(staging_folder)
            self.store(deduped_df, self.lake.silver.days_in(deduped_df), batch_id)

    def store(self, deduped_df: DataFrame, days: set[str], batch_id: int) -> None:
        tombstone_table = self.lake.withdrawals
        # Most rows fall in new date partitions, which have no tombstones to look up.
        key_hashes_df = deduped_df.where(tombstone_table.may_hold_day()).select(
            xxhash64(*KEY).alias("_key")
        )

        def filter_to_batch_keys(stored_df: DataFrame) -> DataFrame:
            return stored_df.join(key_hashes_df, xxhash64(*KEY) == col("_key"), "semi")

        tombstones_df = tombstone_table.read(days, only=filter_to_batch_keys)
        changes_df = deduped_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.amend_once(self.lake.silver, changes_df, batch_id)
        self.amend_once(
            tombstone_table, deduped_df.where("temperature_celsius IS NULL"), batch_id
        )

    def result(self) -> DataFrame:
        return self.lake.silver.read()


class GoldStream(SilverStream):
    """Update silver and recompute the gold hours affected by each micro-batch."""

    name = "gold"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        empty_df = parse_rows_with_machine_id(
            self.lake.spark.createDataFrame([], BRONZE_SCHEMA)
        )
        self.lake.gold.create(
            with_run_timestamp(hourly_metrics(empty_df), "aggregated_at").schema
        )
        return stream_df

    def store(self, deduped_df: DataFrame, days: set[str], batch_id: int) -> None:
        super().store(deduped_df, days, batch_id)
        gold_table = self.lake.gold
        if not self.has_applied(gold_table, batch_id):
            # Readers take each hour's latest version, so this must advance even if the clock doesn't.
            aggregated_at_micros = max(
                to_micros(now()), (gold_table.mark("aggregated_at") or 0) + 1
            )
            commit_markers = {
                **self.marks(batch_id),
                "aggregated_at": aggregated_at_micros,
            }
            hourly_df = self._recompute(get_affected_hours(deduped_df), days)
            gold_table.amend(
                with_run_timestamp(
                    hourly_df, "aggregated_at", from_micros(aggregated_at_micros)
                ),
                commit_markers,
            )

    def result(self) -> DataFrame:
        return self.lake.gold.read()

    def _recompute(self, affected_hours: KeySet, days: set[str]) -> DataFrame:
        """Return one row per affected machine-hour. Rows with null metrics are tombstones."""
        readings_df = self.lake.silver.read(
            days, only=lambda df: affected_hours.screen(df, hour=utc_hour())[0]
        )
        hourly_df = hourly_metrics(readings_df)
        if not affected_hours.is_small:
            # The prefilter's false positives are complete hours, cheaper to drop after aggregation.
            hourly_df = affected_hours.among(hourly_df)
        hourly_df = hourly_df.unionByName(affected_hours.keys, allowMissingColumns=True)
        return deduplicate_by_key(hourly_df, GOLD_KEY, ["reading_count"])


class RefreshStream(GoldStream):
    """Refresh bronze, silver and gold with each micro-batch from a landing folder."""

    name = "refresh"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.lake.bronze.create(BRONZE_SCHEMA)
        return super().prepare(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bronze_df = bronze_rows(batch_df)
        self.append_once(self.lake.bronze, bronze_df, batch_id)
        super().apply(bronze_df, batch_id)
