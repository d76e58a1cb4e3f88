"""Aggregators that support partial aggregation and merging."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    struct,
    var_pop,
    when,
)


@dataclass(frozen=True, eq=False)
class Aggregator(ABC):
    """A mergeable aggregate of ``value`` over a group or an optional window, ignoring nulls."""

    value: Column

    def where(self, condition: Column) -> Self:
        return replace(self, value=when(condition, self.value))

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return self.of_pieces(self.value, window)

    @abstractmethod
    def of_pieces(self, partial: Column, window: WindowSpec | None = None) -> Column:
        """Merge a column of this aggregator's partial results."""

    @abstractmethod
    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial results; either may be null."""


class Sum(Aggregator):
    def of_pieces(self, partial: Column, window: WindowSpec | None = None) -> Column:
        return _apply_window(F.sum(partial), window)

    def combine(self, left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)


class Max(Aggregator):
    def of_pieces(self, partial: Column, window: WindowSpec | None = None) -> Column:
        return _apply_window(F.max(partial), window)

    def combine(self, left: Column, right: Column) -> Column:
        return greatest(left, right)


class Min(Aggregator):
    def of_pieces(self, partial: Column, window: WindowSpec | None = None) -> Column:
        return _apply_window(F.min(partial), window)

    def combine(self, left: Column, right: Column) -> Column:
        return least(left, right)


class Moments(Aggregator):
    """The count ``n``, ``mean`` and sum of squared deviations ``m2``; null if there are no values.

    Tracking deviations instead of raw squares avoids catastrophic cancellation when the variance
    is small relative to the mean.
    """

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        n = _apply_window(count(self.value), window)
        m2 = n * _apply_window(var_pop(self.value), window)
        return _moments_struct(n, _apply_window(avg(self.value), window), m2)

    def of_pieces(self, partial: Column, window: WindowSpec | None = None) -> Column:
        partial_n = partial["n"]
        partial_mean = partial["mean"]
        n = _apply_window(F.sum(partial_n), window)
        mean = _apply_window(F.sum(partial_n * partial_mean), window) / n
        # Sum partial_n * (partial_mean - mean) ** 2 via covariances for numerical stability.
        spread = _apply_window(
            covar_pop(partial_n * partial_mean, partial_mean), window
        )
        spread -= mean * _apply_window(covar_pop(partial_n, partial_mean), window)
        between_m2 = greatest(
            spread * _apply_window(count(partial_n), window), lit(0.0)
        )
        return _moments_struct(
            n, mean, _apply_window(F.sum(partial["m2"]), window) + between_m2
        )

    def combine(self, left: Column, right: Column) -> Column:
        n = left["n"] + right["n"]
        delta = right["mean"] - left["mean"]
        right_weight = right["n"] / n
        m2 = left["m2"] + right["m2"] + delta * delta * left["n"] * right_weight
        return coalesce(
            _moments_struct(n, left["mean"] + delta * right_weight, m2), left, right
        )


Aggregators = Mapping[str, Aggregator]


def aggregate_rows(aggregators: Aggregators) -> list[Column]:
    """Return named expressions that aggregate a group's rows."""
    return [agg.of_rows().alias(name) for name, agg in aggregators.items()]


def merge_partials(aggregators: Aggregators) -> list[Column]:
    """Return named expressions that merge the partial results in columns of the same names."""
    return [agg.of_pieces(col(name)).alias(name) for name, agg in aggregators.items()]


def _moments_struct(n: Column, mean: Column, m2: Column) -> Column:
    return when(n > 0, struct(n.alias("n"), mean.alias("mean"), m2.alias("m2")))


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
