"""Connected components of links between documents, with most of the merging done inside tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from thermocline.llm import ragged
from thermocline.operators.components import connected_components
from thermocline.session import materialize
from thermocline.settings import Setting

# Average number of edges that a task contracts at once.
TASK_LINKS = Setting("spark.thermocline.llm.taskLinks", 1_000_000)


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest id in its ``component``.

    Edges are hashed into buckets of bounded size, and each bucket is contracted to star graphs.
    Stars from different buckets may share nodes, and merging them takes only a few shuffles.
    The result is materialized.
    """
    links = materialize(links.toDF("one", "other").where(col("one") != col("other")))
    num_buckets = max(math.ceil(links.count() / TASK_LINKS.of(links.sparkSession)), 1)
    bucket_id = pmod(xxhash64(greatest("one", "other")), lit(num_buckets))
    grouped = links.withColumn("portion", bucket_id).groupBy("portion")
    stars = grouped.applyInArrow(_contract_edges, "node long, component long")
    return materialize(
        stars if num_buckets == 1 else connected_components(stars, *stars.columns)
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    """Find local components by union-find with path compression, using the smallest id as root."""
    ids = np.stack([ragged.to_numpy(links["one"]), ragged.to_numpy(links["other"])])
    nodes, endpoints = np.unique(ids, return_inverse=True)
    roots = np.arange(len(nodes))
    while np.any(roots[endpoints[0]] != roots[endpoints[1]]):
        np.minimum.at(roots, roots[endpoints].max(0), roots[endpoints].min(0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return pa.table({"node": nodes, "component": nodes[roots]})
