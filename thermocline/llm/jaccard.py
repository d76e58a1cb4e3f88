"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents are compared in tiles of bounded size, within bands of similar set size. In each tile,
popcounts of hashed bitmaps give an upper bound on each overlap, and the remaining pairs are
intersected exactly.

Tiling the whole corpus would be quadratic, so two lossless steps run first. Identical sets are
deduplicated to one representative. Representatives are then partitioned into candidate pools by
signatures that any similar pair must share; most documents share none and are never compared.

In every result, rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are
deduplicated by keeping the maximum text. A null, empty or blank text has no shingles and matches
nothing. Letters A to Z are lowercased. Other columns are not read.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from thermocline.llm import ragged
from thermocline.llm.batches import doc_id
from thermocline.llm.blocks import DocumentBlocks, KeyPostings, lookup_min_doc_ids
from thermocline.llm.links import find_connected_components
from thermocline.llm.shingles import ShingleSets, SimilarityThreshold
from thermocline.operators.rows import require
from thermocline.operators.skew import skew_aware_join
from thermocline.session import materialize
from thermocline.settings import Setting

# Target average number of shingles on one side of a tile.
TILE_SHINGLES = Setting("spark.thermocline.llm.tileShingles", 1_000_000)

# Per-document overhead in shingles, which bounds the number of pairs in a tile of short texts.
_ROW_WEIGHT = 256

# Overlapping tiles are smaller by this factor, since using more of them replicates no extra text.
_OVERLAP_SHRINK_FACTOR = 16

_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest binary, hubs array<long>"


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``.

    ``component_id`` is the minimum id in the document's connected component of the similarity
    graph. Already connected pairs are skipped, so a huge group of near-duplicates takes linear work.
    """
    texts = _select_texts(docs)
    profiles = _build_profiles(texts, similarity)
    candidates = _find_candidates(profiles)
    members = _get_pool_members(texts, candidates)
    merges = [_find_label_merges(_assign_overlapping_tiles(members), similarity)]
    large_pool_members = members.where(col("slices") > 1)
    if not large_pool_members.isEmpty():
        large_pool_members = materialize(_relabel(large_pool_members, merges[0]))
        merges.append(
            _find_label_merges(
                _assign_banded_tiles(large_pool_members, similarity), similarity
            )
        )

    labels = reduce(
        _relabel, merges, candidates.select("digest", col("doc_id").alias("label"))
    )
    labelled_profiles = skew_aware_join(
        profiles, materialize(labels), ["digest"], "left"
    )
    component_id = coalesce("label", "doc_id").alias("component_id")
    return labelled_profiles.select("doc_id", "n_shingles", component_id)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityThreshold = SimilarityThreshold()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The first result has ``left_id`` < ``right_id`` and their ``jaccard``; the second has ``doc_id``
    and ``representative``, the minimum id with the same set. A group of n near-duplicates has up to
    n * (n - 1) / 2 pairs, so prefer ``find_similarity_groups`` when only the groups are needed.
    """
    texts = _select_texts(docs)
    profiles = _build_profiles(texts, similarity)
    candidates = _find_candidates(profiles)
    tiles = _assign_banded_tiles(_get_pool_members(texts, candidates), similarity)
    representative_ids = candidates.select("digest", col("doc_id").alias("first"))
    representative = coalesce("first", "doc_id").alias("representative")
    membership = skew_aware_join(
        profiles, representative_ids, ["digest"], "left"
    ).select("doc_id", representative)
    return (
        _compare_within_tiles(tiles, similarity, spanning=False).distinct(),
        membership,
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return require(docs.select(doc_id(), col("text").cast("string")), "doc_id")


def _build_profiles(texts: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Compute each document's set size, set digest and hubs. Similar documents share a hub."""
    blocks = DocumentBlocks(texts)
    shared_keys = blocks.shared_keys(partial(_compute_signatures, similarity))
    profiles = blocks.apply(
        lambda block, keys: _profile_block(similarity, block, keys),
        _PROFILE_SCHEMA,
        shared_keys,
    )
    return materialize(profiles)


def _find_candidates(profiles: DataFrame) -> DataFrame:
    """Return the representative of each set that has a duplicate or may be similar to another."""
    grouped_by_set = profiles.where(size("hubs") > 0).groupBy(
        "digest", "n_shingles", "hubs"
    )
    return materialize(grouped_by_set.agg(F.min("doc_id").alias("doc_id")))


def _build_shingle_sets(
    similarity: SimilarityThreshold, block: pa.Table
) -> tuple[np.ndarray, ShingleSets]:
    block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    block = block.take(ragged.find_run_offsets(ragged.to_numpy(block["doc_id"]))[:-1])
    return ragged.to_numpy(block["doc_id"]), ShingleSets.of(
        block["text"], similarity.words
    )


def _compute_signatures(
    similarity: SimilarityThreshold, block: pa.Table
) -> KeyPostings:
    doc_ids, shingle_sets = _build_shingle_sets(similarity, block)
    keys, rows = similarity.signatures(shingle_sets)
    return KeyPostings(doc_ids[rows], keys, routes=keys)


def _profile_block(
    similarity: SimilarityThreshold, block: pa.Table, shared_keys: pa.Table
) -> pa.Table:
    """Build the profiles for one block. A hub is the minimum document id of a shared signature.

    A pair that shares n signatures still shares a hub after each side drops its n - 1 smallest.
    Those belong to the most frequent signatures, so dropping them keeps boilerplate from connecting
    unrelated pools.
    """
    doc_ids, shingle_sets = _build_shingle_sets(similarity, block)
    keys, rows = similarity.signatures(shingle_sets)
    positions, hubs = lookup_min_doc_ids(keys, shared_keys)
    order = np.lexsort((hubs, rows[positions]))
    rows, hubs = rows[positions][order], hubs[order]
    ranks = ragged.concat_ranges(1, np.diff(ragged.find_run_offsets(rows)))
    hub_indices = np.flatnonzero(
        ranks >= similarity.signatures_needed(shingle_sets.sizes)[rows]
    )
    hub_indices = hub_indices[
        ragged.find_run_offsets(rows[hub_indices], hubs[hub_indices])[:-1]
    ]
    row_offsets = np.searchsorted(rows[hub_indices], np.arange(len(doc_ids) + 1))
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": shingle_sets.sizes,
            "digest": shingle_sets.digests(),
            "hubs": ragged.to_list_array(hubs[hub_indices], row_offsets),
        }
    )


def _get_pool_members(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates that share a pool, with their texts and the pool's ``slices`` count."""
    pools = find_connected_components(
        candidates.select("doc_id", explode("hubs"))
    ).toDF("doc_id", "pool")
    side_fraction = (col("n_shingles") + _ROW_WEIGHT) / TILE_SHINGLES.of(
        texts.sparkSession
    )
    members = candidates.select(
        "doc_id", "n_shingles", side_fraction.alias("share")
    ).join(pools, "doc_id")
    members = materialize(members)
    num_slices = ceil(F.sum("share") * _OVERLAP_SHRINK_FACTOR).alias("slices")
    pool_sizes = materialize(members.groupBy("pool").agg(num_slices))
    member_texts = skew_aware_join(
        skew_aware_join(texts, members, ["doc_id"]), pool_sizes, ["pool"]
    )
    member_texts = member_texts.groupBy(*members.columns, "slices").agg(
        F.max("text").alias("text")
    )
    return materialize(member_texts).withColumn("label", col("doc_id"))


def _slice(seed: int, num_slices: Column | str = "slices") -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), num_slices)


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign a small pool to one tile, and each member of a large pool to two random tiles.

    The overlap connects a group of near-duplicates across all tiles without cross-tile comparisons.
    """
    slice_ids = explode(array_distinct(array(_slice(0), _slice(1))))
    return members.withColumn("slice", slice_ids).withColumn(
        "tile", xxhash64("pool", "slice")
    )


def _assign_banded_tiles(
    members: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Assign tiles covering all pairs in a pool that are close in size and not yet connected.

    Each band's members are split into sides, and a tile pairs two sides from the same or adjacent
    bands. A component that fills at least a quarter of a side gets dedicated sides, identified by
    ``family``, which need not be compared with each other.
    """
    band_width = math.log(100 / similarity.percent) + 0.01
    members = members.withColumn("band", floor(log("n_shingles") / band_width))
    component_sizes = members.groupBy("pool", "band", "label").agg(
        F.sum("share").alias("share")
    )
    large_component_id = when(col("share") >= 1 / 4, col("label")).alias("family")
    groups = component_sizes.groupBy("pool", "band", large_component_id).agg(
        ceil(F.sum("share")).alias("sides")
    )
    groups = materialize(groups)

    large_components = require(groups, "family").withColumn("label", col("family"))
    mixed_groups = (
        groups.where(col("family").isNull())
        .drop("family")
        .toDF("pool", "band", "loose")
    )
    members = skew_aware_join(
        members, large_components, ["pool", "band", "label"], "left"
    )
    members = skew_aware_join(members, mixed_groups, ["pool", "band"], "left")
    members = members.withColumn("slice", _slice(0, coalesce("sides", "loose")))
    return members.withColumn("side", _side_key()).join(
        _enumerate_tile_sides(groups), "side"
    )


def _enumerate_tile_sides(groups: DataFrame) -> DataFrame:
    """Return one row for each ``side`` of each ``tile``."""
    slice_ids = explode(sequence(lit(0).cast("long"), col("sides") - 1))
    sides = groups.withColumn("slice", slice_ids).withColumn("side", _side_key())
    candidate_bands = explode(array("band", col("band") + 1))
    left_sides = sides.select("pool", candidate_bands, struct("band", "family", "side"))
    left = col("host")
    right = struct("band", "family", "side")
    is_same_component = (left["family"] == col("family")).eqNullSafe(True)
    side_pairs = left_sides.toDF("pool", "band", "host").join(sides, ["pool", "band"])
    return side_pairs.where((left <= right) & ~is_same_component).select(
        xxhash64(left["side"], "side").alias("tile"),
        explode(array_distinct(array(left["side"], "side"))).alias("side"),
    )


def _side_key() -> Column:
    return xxhash64("pool", "band", "slice", "family")


def _compare_within_tiles(
    tiles: DataFrame, similarity: SimilarityThreshold, spanning: bool
) -> DataFrame:
    """Return the similarity edges between the labels in each tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        labels = ragged.to_numpy(tile["label"])
        shingle_sets = ShingleSets.of(tile["text"], similarity.words)
        edges = np.fromiter(
            similarity.links(shingle_sets, labels, spanning), "i8, i8, f8"
        )
        endpoints = np.sort([labels[edges["f0"]], labels[edges["f1"]]], axis=0)
        return pa.table(
            {"left_id": endpoints[0], "right_id": endpoints[1], "jaccard": edges["f2"]}
        )

    grouped = tiles.select("tile", "label", "text").groupBy("tile")
    return grouped.applyInArrow(
        compare_tile, "left_id long, right_id long, jaccard double"
    )


def _find_label_merges(tiles: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Map each ``label`` with an edge in some tile to the ``root`` of its connected component."""
    edges = _compare_within_tiles(tiles, similarity, spanning=True)
    return find_connected_components(edges.select("left_id", "right_id")).toDF(
        "label", "root"
    )


def _relabel(rows: DataFrame, merges: DataFrame) -> DataFrame:
    rows = skew_aware_join(rows, merges, ["label"], "left")
    return rows.withColumn("label", coalesce("root", "label")).drop("root")
