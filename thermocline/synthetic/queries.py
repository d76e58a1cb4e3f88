"""Entry points for sampling a dataset, injecting faults and generating feeds of matching size."""

import logging

from pyspark.sql import DataFrame, SparkSession

from thermocline.operators import sampling
from thermocline.plans.silver import parsed_columns
from thermocline.schema import KEY, MEASURES, RAW_COLUMNS
from thermocline.session import scratch_folder
from thermocline.sources.csv_files import read_csv, write_csv
from thermocline.sources.datasets import load
from thermocline.synthetic import feed

log = logging.getLogger(__name__)


def exact_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.03, seed: int = 7
) -> DataFrame:
    """Sample an exact fraction of the silver readings, deterministically for a given seed."""
    return sampling.exact_sample(
        _readings(spark, data_dir), KEY, seed, fraction=fraction
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver readings with 3% of temperatures and 2% of vibrations set to null."""
    return feed.add_nulls(_readings(spark, data_dir))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver readings with 50 rows duplicated."""
    return feed.add_duplicates(_readings(spark, data_dir))


def inject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver readings with 10 temperatures replaced by a spike value."""
    return feed.add_spikes(_readings(spark, data_dir))


def generate_dirty_feed(
    spark: SparkSession, data_dir: str, readings_per_machine: int = 500
) -> DataFrame:
    """Write a dirty CSV feed for a fleet the size of the ``machines`` table and return its rows."""
    folder = scratch_folder(spark, "feed")
    num_machines = load(spark, data_dir, "machines").count()
    row_count = write_csv(
        feed.generate(spark, num_machines, readings_per_machine), folder
    )
    log.info("Generated %d rows in %s", row_count, folder)
    typed_columns = parsed_columns()
    return read_csv(spark, folder).withColumns(
        {name: typed_columns[name] for name in MEASURES}
    )


def normal_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate normally distributed measures for silver's keys, keeping real reporting patterns."""
    return feed.draw_measures(_readings(spark, data_dir).select(*KEY))


def weighted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a weighted random status for each silver key."""
    return feed.draw_status(_readings(spark, data_dir).select(*KEY))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "silver_readings").select(*RAW_COLUMNS)
