"""Analytics queries that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from thermocline.analytics import cells, distributions, fleet, incidents, series
from thermocline.sources.datasets import load


def multi_grain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily, weekly and all-time metrics, per machine and fleet-wide."""
    return fleet.rollup(_load_silver(spark, data_dir))


def site_hourly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, failing and overheated machines per site and hour."""
    return fleet.aggregate_by_site(
        _load_silver(spark, data_dir), load(spark, data_dir, "machines")
    )


def machine_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a machine exceeded its own temperature limit."""
    return fleet.find_limit_breaches(
        _load_silver(spark, data_dir), load(spark, data_dir, "machines")
    )


def worst_machines_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines per day, ranked by overheated hours and then error count."""
    return fleet.most_troubled(_load_silver(spark, data_dir))


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's hourly mean temperature with other machines of the same model."""
    return fleet.compare_to_peers(
        _load_silver(spark, data_dir), load(spark, data_dir, "machines")
    )


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles and median absolute deviation per machine and measure."""
    return distributions.compute_daily_spread(_load_silver(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each machine's measures."""
    return distributions.compute_correlations(_load_silver(spark, data_dir))


def daily_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each machine's temperature distribution."""
    return distributions.compute_daily_drift(_load_silver(spark, data_dir))


def correlated_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly peak temperatures between machines in the same production cell."""
    return cells.compute_peak_correlations(
        _load_silver(spark, data_dir), load(spark, data_dir, "machines")
    )


def overheat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of machines that repeatedly overheat together."""
    return cells.find_overheating_groups(
        _load_silver(spark, data_dir), load(spark, data_dir, "machines")
    )


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overheating episodes with their start time, end time and peak temperature."""
    return incidents.find_overheating_episodes(_load_silver(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a machine stopped reporting."""
    return incidents.silences(_load_silver(spark, data_dir))


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time in each status, availability and time-weighted temperature."""
    return incidents.compute_time_in_status(_load_silver(spark, data_dir))


def error_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time to recovery (MTTR) and mean time between failures (MTBF)."""
    return incidents.compute_reliability(_load_silver(spark, data_dir))


def pre_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings in the hour before each error began."""
    return incidents.summarize_pre_error_readings(_load_silver(spark, data_dir))


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature outliers against each machine's trailing one-hour baseline."""
    return series.detect_outliers(_load_silver(spark, data_dir))


def despiked_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly temperature metrics, excluding isolated sensor spikes."""
    return series.compute_despiked_hourly_metrics(_load_silver(spark, data_dir))


def resample_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a five-minute grid."""
    return series.resample(_load_silver(spark, data_dir))


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null vibration and pressure values from recent readings."""
    return series.fill_forward(_load_silver(spark, data_dir))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth temperatures with a half-life of thirty minutes."""
    return series.smooth(_load_silver(spark, data_dir))


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "silver_readings")
