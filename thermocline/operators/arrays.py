"""The two ways in which jobs hand work to NumPy: cutting gathered arrays, and summing vectors."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, pandas_udf, transform
from pyspark.sql.types import ArrayType, IntegerType


def split_arrays(
    rows: DataFrame,
    array: str,
    field: str,
    bounds: Callable[[np.ndarray], list[int]],
    part: str,
) -> DataFrame:
    """Replace a column of arrays of structs by one row per ``part`` of each array.

    ``bounds`` sees one field of an array's structs. It returns the index at which each part starts,
    followed by the array's length. Only that field and these indices pass through Python.
    """

    @pandas_udf(ArrayType(IntegerType()))
    def find_bounds(values: pd.Series) -> pd.Series:
        return values.map(bounds)

    parts = transform(
        F.slice("_bounds", 1, F.size("_bounds") - 1),
        lambda start, index: F.slice(
            array, start + 1, get("_bounds", index + 1) - start
        ),
    )
    return (
        rows.withColumn("_bounds", find_bounds(col(array)[field]))
        .withColumn(part, explode(parts))
        .drop(array, "_bounds")
    )


def sum_batches(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Add up the vector of ``size`` numbers that a kernel makes of each batch of rows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = sum(
            (kernel(batch) for batch in batches if len(batch)), np.zeros(size)
        )
        yield pa.record_batch({"place": np.arange(size), "value": partial})

    total = np.zeros(size)
    partials = rows.mapInArrow(add_up, "place long, value double")
    for place, value in partials.groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return total
