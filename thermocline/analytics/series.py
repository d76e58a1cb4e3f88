"""Per-machine time series operations: outlier detection, smoothing, forward fill and resampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from thermocline.functions.readings import is_finite, is_hot
from thermocline.functions.statistics import interpolate
from thermocline.functions.times import (
    HOUR,
    MAX_READING_GAP,
    MINUTE,
    SLOT_DURATION,
    round_down,
    utc_hour,
)
from thermocline.operators.folds import Max, Min, Moments, Sum
from thermocline.operators.ordered import (
    with_neighbours,
    with_running_aggregates,
    with_trailing_aggregates,
)
from thermocline.operators.rows import evaluate_once, with_epoch_micros
from thermocline.schema import KEY, MEASURES

_MACHINE_KEYS = ["machine_id"]

# To avoid overflow, smoothing weights are relative to the end of a block this many half-lives
# long. After _LOOKBACK_BLOCKS blocks, a weight underflows double precision to zero.
_HALF_LIVES_PER_BLOCK = 48
_LOOKBACK_BLOCKS = 23


def detect_outliers(
    silver: DataFrame,
    lookback: int = HOUR,
    min_samples: int = 6,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Return temperature outliers by z-score against the machine's trailing ``lookback`` window."""
    temperature = col("temperature_celsius")
    baseline = col("baseline")
    aggregates = {
        "baseline": Moments(temperature),
        "low": Min(temperature),
        "high": Max(temperature),
    }
    stddev = sqrt(try_divide(baseline["m2"], baseline["n"] - 1))
    return (
        with_trailing_aggregates(
            _get_finite_temperatures(silver),
            _MACHINE_KEYS,
            "micros",
            lookback,
            aggregates,
        )
        .where((baseline["n"] >= min_samples) & (col("low") < col("high")))
        .select(
            *KEY,
            temperature,
            baseline["n"].alias("baseline_count"),
            baseline["mean"].alias("baseline_mean"),
            stddev.alias("baseline_sd"),
            try_divide(temperature - baseline["mean"], stddev).alias("z_score"),
        )
        .where(F.abs("z_score") > z_threshold)
    )


def compute_despiked_hourly_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate hourly temperatures without isolated spikes; flag overheated and spike-only hours."""

    def is_cool_within_gap(neighbour: str) -> Column:
        gap = F.abs(col(f"{neighbour}.micros") - col("micros"))
        return ~is_hot(f"{neighbour}.temperature_celsius") & (gap <= MAX_READING_GAP)

    is_spike = (
        is_hot() & is_cool_within_gap("previous") & is_cool_within_gap("next")
    ).eqNullSafe(True)
    despiked_temp = when(~is_spike, col("temperature_celsius"))
    verdict = when(is_hot("max_temp"), "overheated").when(
        col("spike_count") > 0, "spike_only"
    )
    return (
        with_neighbours(
            _get_finite_temperatures(silver),
            _MACHINE_KEYS,
            "micros",
            "temperature_celsius",
        )
        .groupBy("machine_id", utc_hour().alias("hour"))
        .agg(
            count("*").alias("reading_count"),
            count_if(is_spike).alias("spike_count"),
            avg(despiked_temp).alias("avg_temp"),
            F.max(despiked_temp).alias("max_temp"),
        )
        .withColumn("verdict", verdict.otherwise("normal"))
    )


def fill_forward(
    silver: DataFrame,
    measures: tuple[str, ...] = ("vibration_ms2", "pressure_bar"),
    max_age: int = 30 * MINUTE,
) -> DataFrame:
    """Fill nulls from the machine's last finite value within ``max_age`` and add its timestamp."""
    aggregates = {
        f"last_{name}": Max(_make_time_value_struct(name)) for name in measures
    }
    readings = with_running_aggregates(
        with_epoch_micros(silver), _MACHINE_KEYS, "micros", before=aggregates
    )

    columns = []
    for name in measures:
        last = col(f"last_{name}")
        fill_source = when(
            col(name).isNull() & (col("micros") - last["micros"] <= max_age), last
        )
        columns.append(coalesce(name, fill_source["value"]).alias(name))
        columns.append(
            timestamp_micros(fill_source["micros"]).alias(f"{name.split('_')[0]}_from")
        )
    null_timestamp_rows = silver.where(col("timestamp").isNull()).select(
        *KEY, *measures
    )
    return readings.select(*KEY, *columns).unionByName(
        null_timestamp_rows, allowMissingColumns=True
    )


def resample(
    silver: DataFrame, step: int = SLOT_DURATION, max_gap: int = 30 * MINUTE
) -> DataFrame:
    """Resample measures at ``step`` intervals, interpolating linearly across gaps up to ``max_gap``.

    Each reading emits the grid points since the previous reading, which avoids building and
    joining a full time grid.
    """
    micros = col("micros")
    grid_point = col("mark")
    readings = with_running_aggregates(
        with_epoch_micros(silver),
        _MACHINE_KEYS,
        "micros",
        before={
            "previous": Max(micros),
            **{f"left_{m}": Max(_make_time_value_struct(m)) for m in MEASURES},
        },
        after={f"right_{m}": Min(_make_time_value_struct(m)) for m in MEASURES},
    )
    lower_bound = when(micros - col("previous") <= max_gap, col("previous")).otherwise(
        micros - 1
    )
    first_point = round_down(lower_bound, step) + step
    last_point = round_down(micros, step)
    grid_points = when(
        first_point <= last_point, sequence(first_point, last_point, lit(step))
    )
    current_or_next = {
        f"right_{m}": coalesce(_make_time_value_struct(m), f"right_{m}")
        for m in MEASURES
    }

    def interpolate_measure(name: str) -> Column:
        left = col(f"left_{name}")
        right = col(f"right_{name}")
        gap = right["micros"] - left["micros"]
        interpolated = interpolate(
            left["value"], right["value"], (grid_point - left["micros"]) / gap
        )
        return when(right["micros"] == grid_point, right["value"]).when(
            gap <= max_gap, interpolated
        )

    return (
        readings.withColumns(current_or_next)
        .withColumn("mark", explode(grid_points))
        .select(
            "machine_id",
            timestamp_micros(grid_point).alias("mark"),
            evaluate_once(
                *(interpolate_measure(name).alias(name) for name in MEASURES)
            ),
            (grid_point == micros).alias("observed"),
        )
        .where(coalesce(*MEASURES).isNotNull())
    )


def smooth(silver: DataFrame, half_life: int = 30 * MINUTE) -> DataFrame:
    """Compute each machine's exponentially weighted moving average (EWMA) of temperature.

    Weights halve every ``half_life``. Scaling up later readings is equivalent to decaying earlier
    ones, and turns the recurrence into two running sums. Each time block is seeded with a
    carryover row that holds the decayed sums of the preceding blocks.
    """
    block_duration = _HALF_LIVES_PER_BLOCK * half_life
    micros = col("micros")
    weight = F.pow(
        0.5, (block_duration - pmod(micros, lit(block_duration))) / half_life
    )
    readings = _get_finite_temperatures(silver).withColumns(
        {
            "block": (round_down(micros, block_duration) / block_duration).cast("long"),
            "weight": weight,
            "weighted": weight * col("temperature_celsius"),
        }
    )
    running_sums = with_running_aggregates(
        readings.unionByName(
            _compute_block_carryover(readings), allowMissingColumns=True
        ),
        ["machine_id", "block"],
        "micros",
        before={f"earlier_{name}": Sum(col(name)) for name in ("weight", "weighted")},
        sized_like=readings,
    )
    weighted_sum, total_weight = (
        col(name) + col(f"earlier_{name}") for name in ("weighted", "weight")
    )
    return running_sums.where(col("timestamp").isNotNull()).select(
        *KEY,
        "temperature_celsius",
        (weighted_sum / total_weight).alias("smoothed_temp"),
    )


def _compute_block_carryover(readings: DataFrame) -> DataFrame:
    """Build a row per machine and block that sorts first and holds earlier blocks' decayed sums."""
    window = (
        Window.partitionBy("machine_id")
        .orderBy("block")
        .rangeBetween(-_LOOKBACK_BLOCKS, -1)
    )
    summary = struct(
        "block", *(F.sum(name).alias(name) for name in ("weight", "weighted"))
    )
    blocks = readings.groupBy("machine_id", "block").agg(summary.alias("summary"))

    def sum_with_decay(name: str) -> Column:
        def add_block(acc: Column, prior_block: Column) -> Column:
            half_lives = (col("block") - prior_block["block"]) * _HALF_LIVES_PER_BLOCK
            return acc + prior_block[name] * F.pow(0.5, half_lives)

        return aggregate("earlier", lit(0.0), add_block).alias(name)

    return blocks.withColumn("earlier", collect_list("summary").over(window)).select(
        "machine_id",
        "block",
        lit(-(2**63)).alias("micros"),
        sum_with_decay("weight"),
        sum_with_decay("weighted"),
    )


def _get_finite_temperatures(silver: DataFrame) -> DataFrame:
    readings = silver.select(*KEY, "temperature_celsius")
    return with_epoch_micros(readings.where(is_finite("temperature_celsius")))


def _make_time_value_struct(measure: str) -> Column:
    """Return a (micros, value) struct that sorts by time, or null if the value is not finite."""
    return when(is_finite(measure), struct("micros", col(measure).alias("value")))
