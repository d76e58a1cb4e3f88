"""A fleet-wide hidden Markov model with healthy, degrading and faulty states.

Observations are temperature and vibration residuals after adjusting for the machine's baseline and
its current load. Without the baseline, states would vary by machine; without the load adjustment,
they would track load. A slot that is mostly overheating is reduced to a flag, so a higher
temperature never looks healthier. Statuses are not used, so they remain available for validation.

Each Baum-Welch iteration is one Spark job: tasks run forward-backward over each machine's
five-minute slots, whose number is bounded by the time range, and Spark sums the expected counts.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    isnan,
    median,
    regr_slope,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    var_pop,
    when,
    zeroifnull,
)

from thermocline.functions.readings import is_hot
from thermocline.functions.statistics import clamp
from thermocline.functions.times import MINUTE, SLOT_DURATION, round_down
from thermocline.models.features import MAX_DRIFT_DEGREES
from thermocline.operators.arrays import sum_batches
from thermocline.operators.rows import with_epoch_micros
from thermocline.schema import MEASURES
from thermocline.session import materialize

log = logging.getLogger(__name__)

STATES = ("healthy", "degrading", "faulty")
SYMPTOMS = ("temperature_celsius", "vibration_ms2")

# Pressure is a proxy for load, which raises both symptoms even in a healthy machine.
LOAD = "pressure_bar"

# A gap longer than this starts a new sequence.
_MAX_GAP = 30 * MINUTE

# Per measure, the nominal value and the maximum deviation for a slot to count as in range.
_NOMINAL = dict(zip(MEASURES, [(75.0, 75.0), (2.5, 10.0), (5.0, 5.0)], strict=True))

# Load is clipped to this many bars from the baseline; more explains no extra heat or vibration.
_MAX_LOAD = 3.0

# Per state, the probability that a slot is overheating. In the first two, that is a sensor spike.
_OVERHEAT_PROBABILITY = np.array([0.001, 0.001, 0.8])

# The fraction of faulty slots whose vibration looks healthy.
_SILENT_FAULT_RATE = 0.05

# Per state and symptom, the z-score above which the emission density stops decreasing.
_SATURATION = np.array([[np.inf, np.inf], [np.inf, 2.0], [0.0, 0.0]])

# Any state may emit an outlier, such as a sensor fault value, with this density per symptom.
_OUTLIER_DENSITY = np.array([1e-5, 1e-4])

# The pseudo-count, in slots, given to a prior baseline or to the initial parameters.
_PRIOR_SLOTS = 10.0

_SLOTS_PER_CHUNK = 50_000


@dataclass(eq=False)
class HealthModel:
    """Initial and transition probabilities, Gaussian emission parameters and load coefficients."""

    start: np.ndarray
    moves: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    per_load: np.ndarray
    load_variance: np.ndarray
    converged: bool = False

    def __post_init__(self) -> None:
        for name in vars(self).keys() - {"converged"}:
            setattr(self, name, np.asarray(getattr(self, name), dtype=float))


def build_machine_histories(silver: DataFrame) -> DataFrame:
    """Return each machine's time-ordered ``slots``, with measures relative to its baseline.

    The baseline is the median of its in-range slots, shrunk towards the fleet baseline, which is
    shrunk towards the nominal value. This keeps an always-hot machine from looking normal.
    """
    hot = (avg(is_hot().cast("double")) >= 0.5).alias("hot")
    slots = materialize(
        with_epoch_micros(silver)
        .groupBy("machine_id", round_down(col("micros"), SLOT_DURATION).alias("micros"))
        .agg(
            count("*").alias("readings"), hot, *(_slot_mean(name) for name in MEASURES)
        )
    )
    fleet_baseline = slots.agg(
        *(_shrink_to_prior(name, avg, _NOMINAL[name][0]) for name in MEASURES)
    ).first()

    def subtract_baseline(slot: Column) -> Column:
        deviations = ((slot[name] - col(name)).alias(name) for name in MEASURES)
        return struct(
            *(slot[name].alias(name) for name in ("micros", "readings", "hot")),
            *deviations,
        )

    sorted_slots = sort_array(
        collect_list(struct("micros", "readings", "hot", *MEASURES))
    )
    baselines = (
        _shrink_to_prior(name, median, fleet_baseline[name]) for name in MEASURES
    )
    machines = slots.groupBy("machine_id").agg(sorted_slots.alias("slots"), *baselines)
    return materialize(
        machines.select(
            "machine_id", transform("slots", subtract_baseline).alias("slots")
        )
    )


def fit_health_model(
    histories: DataFrame, max_steps: int = 50, tolerance: float = 1e-3
) -> HealthModel:
    """Run Baum-Welch until the log-likelihood per slot changes by less than ``tolerance``.

    The model records whether it converged within ``max_steps``, and a warning is logged if not.
    """
    model = prior = _initialise_model(histories)
    previous_log_likelihood = -np.inf
    for _ in range(max_steps):
        counts = _expectation_step(histories, model)
        model = _maximisation_step(counts, prior)
        log_likelihood = counts["likelihood"] / max(counts["slots"], 1)
        if abs(log_likelihood - previous_log_likelihood) < tolerance:
            return replace(model, converged=True)
        previous_log_likelihood = log_likelihood
    log.warning("The health model has not converged in %d steps", max_steps)
    return model


def label_slots(histories: DataFrame, model: HealthModel) -> DataFrame:
    """Label each non-empty five-minute slot with its most likely ``state`` and its probability."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _iter_chunks(batch)):
            slots = chunk["slots"].flatten()
            posteriors = _ForwardBackward(chunk, model).chances
            columns = {
                "machine_id": chunk["machine_id"].take(
                    chunk["slots"].value_parent_indices()
                ),
                "micros": slots.field("micros"),
                "reading_count": slots.field("readings"),
                "state": pa.array(STATES).take(posteriors.argmax(axis=1)),
                "probability": posteriors.max(axis=1),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "machine_id string, micros long, reading_count long, state string, probability double"
    labels = histories.mapInArrow(label_batches, schema).withColumn(
        "micros", timestamp_micros("micros")
    )
    return labels.withColumnRenamed("micros", "slot_start")


_COUNTS_DTYPE = np.dtype(
    [
        ("slots", float),
        ("likelihood", float),
        ("start", float, len(STATES)),
        ("moves", float, (len(STATES), len(STATES))),
        *(
            (name, float, (len(STATES), len(SYMPTOMS)))
            for name in ("weight", "sum", "squares")
        ),
    ]
)


class _ForwardBackward:
    """The forward-backward algorithm over all slots in a chunk of machines.

    Each slot has a matrix of transition probabilities times emission likelihoods. At the start of a
    sequence every row uses the initial distribution, so the machines form one chain that resets there.
    """

    def __init__(self, chunk: pa.RecordBatch, model: HealthModel):
        slots = chunk["slots"].flatten()
        machine_indices = chunk["slots"].value_parent_indices().to_numpy()
        emission = self._observe(slots, model)
        same_sequence = (np.diff(machine_indices) == 0) & (
            np.diff(slots.field("micros")) <= _MAX_GAP
        )
        self.begins = np.r_[True, ~same_sequence]
        transitions = np.where(self.begins[:, None, None], model.start, model.moves)
        step_matrices = transitions * emission[:, None, :]

        forward = _prefix_products(step_matrices)
        backward = _prefix_products(step_matrices[::-1].transpose(0, 2, 1))[::-1]
        forward_joint = forward[:, :, None] * step_matrices
        self.likelihood = np.log(np.einsum("tij->t", forward_joint)).sum()
        joint = forward_joint * backward[:, None, :]
        self.pairs = joint / np.einsum("tij->t", joint)[:, None, None]
        self.chances = np.minimum(np.einsum("tij->tj", self.pairs), 1.0)

    def _observe(self, slots: pa.StructArray, model: HealthModel) -> np.ndarray:
        """Compute emission likelihoods per slot and state. Array axes are (slot, state, symptom)."""
        symptoms = np.column_stack([slots.field(name) for name in SYMPTOMS])[:, None, :]
        hot = np.asarray(slots.field("hot").fill_null(False))
        symptoms[hot, :, 0] = np.nan
        load = np.clip(np.asarray(slots.field(LOAD)), -_MAX_LOAD, _MAX_LOAD)[
            :, None, None
        ]
        self.excess = np.nan_to_num(symptoms) - model.per_load * np.nan_to_num(load)
        # Where load is missing, add its uncertainty to each state's emission variance.
        stddev = np.sqrt(
            model.variances + np.isnan(load) * (model.per_load**2 * model.load_variance)
        )
        z_scores = (self.excess - model.means) / stddev

        is_observed = ~np.isnan(symptoms)
        normal_density = _normal_pdf(z_scores) / stddev
        self.genuine = (
            is_observed * normal_density / (normal_density + _OUTLIER_DENSITY)
        )
        density = np.where(
            z_scores > _SATURATION, _normal_pdf(_SATURATION) / stddev, normal_density
        )
        density[:, 2, 1] += _SILENT_FAULT_RATE * (density[:, 0, 1] - density[:, 2, 1])
        density = np.where(is_observed, density + _OUTLIER_DENSITY, 1.0)
        overheat_likelihood = np.where(
            hot[:, None], _OVERHEAT_PROBABILITY, 1 - _OVERHEAT_PROBABILITY
        )
        return overheat_likelihood * density[..., 0] * density[..., 1]

    def expected_counts(self) -> np.ndarray:
        weights = self.chances[:, :, None] * self.genuine
        counts = (
            len(self.chances),
            self.likelihood,
            self.chances[self.begins].sum(axis=0),
            self.pairs[~self.begins].sum(axis=0),
            *((weights * self.excess**power).sum(axis=0) for power in range(3)),
        )
        return np.array([counts], _COUNTS_DTYPE).view(float)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """For each matrix, return a row of ones times all preceding matrices, normalised to sum to one.

    Uses a blocked prefix scan: the n matrices are split into about sqrt(n) blocks, which are
    scanned in one vectorised pass and then combined using each block's total product.
    """
    block_size = math.isqrt(len(matrices)) + 1
    num_states = matrices.shape[1]
    products = np.tile(np.eye(num_states), (block_size * block_size, 1, 1))
    products[1 : len(matrices)] = matrices[:-1]
    products = products.reshape(block_size, block_size, num_states, num_states)
    for step in range(1, block_size):
        product = products[:, step - 1] @ products[:, step]
        products[:, step] = product / np.einsum("pij->p", product)[:, None, None]
    block_prefixes = np.ones((block_size, num_states))
    for block in range(1, block_size):
        block_prefixes[block] = (
            block_prefixes[block - 1]
            @ products[block - 1, -1]
            / block_prefixes[block - 1].sum()
        )
    rows = np.einsum("pi,psij->psj", block_prefixes, products).reshape(-1, num_states)[
        : len(matrices)
    ]
    return rows / np.einsum("tj->t", rows)[:, None]


def _normal_pdf(z_scores: np.ndarray) -> np.ndarray:
    return np.exp(-(z_scores**2) / 2) / math.sqrt(2 * math.pi)


def _slot_mean(name: str) -> Column:
    """Average a measure, clamping infinities. Hot temperatures count towards ``hot`` instead."""
    is_usable = ~is_hot() if name == "temperature_celsius" else ~isnan(name)
    return avg(when(is_usable, clamp(col(name), -1e6, 1e6))).alias(name)


def _shrink_to_prior(
    name: str, agg_func: Callable[[Column], Column], prior: float
) -> Column:
    """Aggregate a measure over in-range slots, shrinking small samples towards ``prior``."""
    nominal, max_deviation = _NOMINAL[name]
    in_range_value = when(
        ~col("hot") & (F.abs(col(name) - nominal) <= max_deviation), col(name)
    )
    total = (
        zeroifnull(agg_func(in_range_value)) * count(in_range_value)
        + prior * _PRIOR_SLOTS
    )
    return (total / (count(in_range_value) + _PRIOR_SLOTS)).alias(name)


def _initialise_model(histories: DataFrame) -> HealthModel:
    """Build the initial model: degrading machines vibrate more, and faulty ones also run hot."""
    in_range_slots = histories.select(inline("slots")).where(
        F.abs("temperature_celsius") < MAX_DRIFT_DEGREES
    )
    in_range_slots = in_range_slots.where(
        (F.abs(LOAD) <= _MAX_LOAD)
        & (F.abs("vibration_ms2") <= _NOMINAL["vibration_ms2"][1])
    )
    slopes = (zeroifnull(regr_slope(name, LOAD)) for name in SYMPTOMS)
    load_slopes, load_variance = in_range_slots.agg(
        array(*slopes), zeroifnull(var_pop(LOAD))
    ).first()
    return HealthModel(
        start=[0.9, 0.08, 0.02],
        moves=[[0.98, 0.015, 0.005], [0.05, 0.9, 0.05], [0.05, 0.05, 0.9]],
        means=[[0.0, 0.0], [0.0, 1.0], [60.0, 3.0]],
        variances=np.square([[5.0, 0.3], [5.0, 0.5], [25.0, 1.2]]),
        per_load=load_slopes,
        load_variance=load_variance,
    )


def _expectation_step(histories: DataFrame, model: HealthModel) -> np.void:
    def compute_counts(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            _ForwardBackward(chunk, model).expected_counts()
            for chunk in _iter_chunks(batch)
        )

    return sum_batches(histories, compute_counts, _COUNTS_DTYPE.itemsize // 8).view(
        _COUNTS_DTYPE
    )[0]


def _maximisation_step(counts: np.void, prior: HealthModel) -> HealthModel:
    def add_pseudo_counts(name: str, per_slot: np.ndarray) -> np.ndarray:
        return counts[name] + _PRIOR_SLOTS * per_slot

    def pool_emission_stats(name: str, per_slot: np.ndarray) -> np.ndarray:
        # Tie the healthy and degrading temperature parameters, or they fit the day/night cycle.
        totals = add_pseudo_counts(name, per_slot)
        totals[:2, 0] = totals[:2, 0].sum()
        return totals

    start_counts = add_pseudo_counts("start", prior.start)
    transition_counts = add_pseudo_counts("moves", prior.moves)
    weight = pool_emission_stats("weight", np.ones_like(prior.means))
    means = pool_emission_stats("sum", prior.means) / weight
    return replace(
        prior,
        start=start_counts / start_counts.sum(),
        moves=transition_counts / transition_counts.sum(axis=1, keepdims=True),
        means=means,
        variances=pool_emission_stats("squares", prior.variances + prior.means**2)
        / weight
        - means**2,
    )


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of about ``_SLOTS_PER_CHUNK`` slots without splitting a machine."""
    chunk_ids = batch["slots"].offsets.to_numpy()[:-1] // _SLOTS_PER_CHUNK
    _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)
