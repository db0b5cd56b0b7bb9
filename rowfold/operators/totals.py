"""Decomposable aggregates, whose partial results can be merged in any grouping and order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from rowfold.operators.measures import Measure, running_max, running_min, running_sum

AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
RUNNING_AGGREGATES = {"sum": running_sum, "min": running_min, "max": running_max}


@dataclass(frozen=True)
class AggregateSpec:
    """A "sum", "min" or "max" aggregate that ignores nulls. With no values the result is null, or 0 for a count."""

    kind: str
    value: Column | str
    is_count: bool = False

    def of_rows(self) -> Column:
        return count(self.value) if self.is_count else AGGREGATES[self.kind](self.value)

    def of_parts(self, name: str) -> Column:
        return AGGREGATES[self.kind](name)

    def running(self, name: str) -> Measure:
        """Return the running aggregate of the partial results in ``name``, up to and including the current row."""
        return RUNNING_AGGREGATES[self.kind](name)

    def finished(self, name: str) -> Column:
        return zeroifnull(name) if self.is_count else col(name)


def count_of(value: Column | str = "*") -> AggregateSpec:
    """Return an aggregate that counts all rows, or only those where ``value`` is not null."""
    return AggregateSpec("sum", value, is_count=True)


def sum_of(value: Column | str) -> AggregateSpec:
    return AggregateSpec("sum", value)


def min_of(value: Column | str) -> AggregateSpec:
    return AggregateSpec("min", value)


def max_of(value: Column | str) -> AggregateSpec:
    return AggregateSpec("max", value)
