"""Run NumPy kernels over a DataFrame in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from thermocline.llm import ragged

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 64


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Make a column safe to decode: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``limit`` bytes of ``text``."""
    for batch in batches:
        sizes = (
            ragged.to_numpy(pc.binary_length(batch["text"]).fill_null(0)) + ROW_BYTES
        )
        for start, stop in pairwise(
            ragged.find_run_offsets(ragged.counts_to_offsets(sizes)[:-1] // limit)
        ):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each slice. It must return a dict of columns matching ``schema``."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit):
            yield pa.record_batch(kernel(batch))

    return df.mapInArrow(apply_kernel, schema)


def sum_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: int | tuple[int, ...],
    limit: int = SLICE_BYTES,
) -> np.ndarray:
    """Return the element-wise sum of the fixed-shape arrays that ``kernel`` produces per slice.

    Each task computes a partial sum, Spark merges the partial sums by array index, and only the
    total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in slices(batches, limit):
            partial_sum += kernel(batch)
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum.flat[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    merged_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[ragged.to_numpy(merged_sums["cell"])] = ragged.to_numpy(
        merged_sums["value"]
    )
    return total
