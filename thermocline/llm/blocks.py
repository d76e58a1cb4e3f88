"""Find keys shared by multiple documents, when each document has hundreds of keys.

Documents are hash-partitioned by id into blocks of a few megabytes. Each block sends its distinct
keys once, packed into arrays, and receives the shared ones back. A key that occurs in a third of
the corpus therefore costs one entry per block. Positions are never shuffled: each block recomputes
them from its text. All steps of one query reuse the same shuffle of the texts.

Equal keys are routed to the same bucket. With millions of blocks and buckets, every array would
hold a single key, and a hot key would overload its bucket. At that scale, keys are routed through a
butterfly network of relays, each of which merges equal keys and has bounded fan-in and fan-out.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from thermocline.llm import ragged
from thermocline.llm.batches import ROW_BYTES
from thermocline.session import shuffle_partitions
from thermocline.settings import Setting

# Target average size of the text in a block of documents.
BLOCK_BYTES = Setting("spark.thermocline.llm.blockBytes", 6 << 20)

# Maximum receivers per block or relay. The default needs one hop up to 50 GB and two up to 200 TB.
FAN_OUT = Setting("spark.thermocline.llm.fanOut", 4096)

_MAX_BLOCKS_PER_TASK = 64

_MESSAGE_SCHEMA = "bucket int, keys array<long>, firsts array<long>, several array<boolean>, block int"
_SHARED_KEYS_SCHEMA = "block int, keys array<long>, firsts array<long>"


class KeyPostings(NamedTuple):
    """Parallel arrays recording which document contains which key.

    ``routes`` is a second hash of the value behind each key. Keys are compared only if they are
    routed to the same bucket, so the collision probability does not grow with the corpus.
    """

    doc_ids: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class Hop:
    """One shuffle that routes each key towards its bucket, within a range of ``span`` ids.

    The receiver's id equals the key's bucket modulo ``span``, so the last hop, whose span covers
    all ``buckets``, reaches the target bucket. A relay writes its own id to the ``block`` column of
    the messages it sends.
    """

    span: int
    buckets: int

    @classmethod
    def route(cls, min_buckets: int, fan_out: int) -> list["Hop"]:
        """Return the shortest sequence of hops that reaches at least ``min_buckets`` buckets."""
        if fan_out < 2:
            raise ValueError(f"{FAN_OUT.key} must be at least 2")
        num_hops = 1
        while fan_out**num_hops < min_buckets:
            num_hops += 1
        radix = next(
            radix for radix in range(1, fan_out + 1) if radix**num_hops >= min_buckets
        )
        return [cls(radix**hop, radix**num_hops) for hop in range(1, num_hops + 1)]

    @property
    def arrives(self) -> bool:
        return self.span == self.buckets

    @property
    def schema(self) -> str:
        return (
            _MESSAGE_SCHEMA
            if self.arrives
            else f"{_MESSAGE_SCHEMA}, targets array<int>"
        )

    def send(self, block: pa.Table, postings: KeyPostings) -> pa.Table:
        merged = _aggregate_by_key(postings.keys.view(np.int64), postings.doc_ids)
        return self._address(
            block["block"][0], merged, (postings.routes >> 16) % self.buckets
        )

    def relay(self, sent: pa.Table) -> pa.Table:
        return self._address(
            sent["bucket"][0], _merge_messages(sent), ragged.flat(sent["targets"])
        )

    def _address(
        self, sender: pa.Scalar, merged: "_Merged", target_buckets: np.ndarray
    ) -> pa.Table:
        key_buckets = np.empty(len(merged.keys), np.int32)
        key_buckets[merged.codes] = target_buckets
        columns = {
            "keys": merged.keys,
            "firsts": merged.firsts,
            "several": merged.several,
        }
        if not self.arrives:
            columns["targets"] = key_buckets
        range_start = sender.as_py() % self.buckets // self.span * self.span
        messages = _pack_by_destination(
            "bucket", range_start + key_buckets % self.span, **columns
        )
        return messages.append_column("block", pa.repeat(sender, len(messages)))


class DocumentBlocks:
    """Rows with a non-null ``doc_id`` and a ``text``, hash-partitioned into blocks.

    The number of blocks is derived from the measured size of the input.
    """

    def __init__(self, df: DataFrame):
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
        (total_bytes,) = df.agg(F.sum(row_bytes)).first()
        spark = df.sparkSession
        min_blocks = math.ceil((total_bytes or 0) / BLOCK_BYTES.of(spark))
        self._tasks = max(shuffle_partitions(spark), min_blocks // _MAX_BLOCKS_PER_TASK)
        self._hops = Hop.route(
            self._per_task(min_blocks // 2) * self._tasks, FAN_OUT.of(spark)
        )
        block_id = pmod(
            xxhash64("doc_id"), lit(self._per_task(min_blocks) * self._tasks)
        )
        self._rows = df.withColumn("block", block_id.cast("int"))

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str | StructType,
        shared_keys: DataFrame | None,
    ) -> DataFrame:
        """Call ``func`` on every block, also passing the block's ``shared_keys`` if given."""
        blocks = self._dealt(self._rows, "block")
        if shared_keys is not None:
            blocks = blocks.cogroup(self._dealt(shared_keys, "block"))
        return blocks.applyInArrow(func, schema)

    def shared_keys(
        self,
        get_postings: Callable[..., KeyPostings],
        prior_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return each block's keys that occur in multiple documents, for ``lookup_min_doc_ids``.

        ``get_postings`` is called like ``func`` in ``apply``, with ``prior_keys`` as the shared keys.
        """
        first_hop, *relay_hops = self._hops

        def send(block: pa.Table) -> pa.Table:
            return first_hop.send(block, get_postings(block))

        def send_with_prior_keys(block: pa.Table, block_keys: pa.Table) -> pa.Table:
            return first_hop.send(block, get_postings(block, block_keys))

        messages = self.apply(
            send if prior_keys is None else send_with_prior_keys,
            first_hop.schema,
            prior_keys,
        )
        stages = [self._dealt(messages, "bucket")]
        for hop in relay_hops:
            stages.append(self._dealt(_apply_relay_hop(stages[-1], hop), "bucket"))

        responses = stages.pop().applyInArrow(_resolve_shared_keys, _SHARED_KEYS_SCHEMA)
        for stage in reversed(stages):
            responses = stage.cogroup(self._dealt(responses, "block")).applyInArrow(
                _route_responses, _SHARED_KEYS_SCHEMA
            )
        return responses

    def _per_task(self, num_groups: int) -> int:
        return max(math.ceil(num_groups / self._tasks), 1)

    def _dealt(self, df: DataFrame, group_col: str) -> GroupedData:
        """Distribute groups evenly across tasks; hash partitioning so few would cause skew."""
        return df.repartitionById(self._tasks, group_col).groupBy(group_col)


def lookup_min_doc_ids(
    keys: np.ndarray, shared_keys: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the shared keys in ``keys``, and the minimum document id of each."""
    indices = pc.index_in(
        pa.array(keys.view(np.int64)), pa.array(ragged.flat(shared_keys["keys"]))
    )
    positions = np.flatnonzero(ragged.to_numpy(indices.is_valid()))
    return (
        positions,
        ragged.flat(shared_keys["firsts"])[ragged.to_numpy(indices.drop_null())],
    )


class _Merged(NamedTuple):
    """Entries aggregated by key.

    ``keys`` holds the distinct keys and ``codes`` each entry's index into them. For each key,
    ``firsts`` is the minimum document id and ``several`` is true if multiple documents contain it.
    """

    keys: np.ndarray
    codes: np.ndarray
    firsts: np.ndarray
    several: np.ndarray


def _apply_relay_hop(grouped_messages: GroupedData, hop: Hop) -> DataFrame:
    return grouped_messages.applyInArrow(lambda sent: hop.relay(sent), hop.schema)


def _resolve_shared_keys(sent: pa.Table) -> pa.Table:
    keys, codes, min_doc_ids, is_shared = _merge_messages(sent)
    source_blocks = _get_source_blocks(sent)[is_shared[codes]]
    shared_codes = codes[is_shared[codes]]
    return _pack_by_destination(
        "block",
        source_blocks,
        keys=keys[shared_codes],
        firsts=min_doc_ids[shared_codes],
    )


def _route_responses(sent: pa.Table, answers: pa.Table) -> pa.Table:
    """Route the responses that a relay received back to every sender of those keys."""
    keys = ragged.flat(sent["keys"])
    positions, min_doc_ids = lookup_min_doc_ids(keys, answers)
    return _pack_by_destination(
        "block",
        _get_source_blocks(sent)[positions],
        keys=keys[positions],
        firsts=min_doc_ids,
    )


def _get_source_blocks(sent: pa.Table) -> np.ndarray:
    lengths = ragged.to_numpy(pc.list_value_length(sent["keys"]))
    return np.repeat(ragged.to_numpy(sent["block"]), lengths)


def _merge_messages(sent: pa.Table) -> _Merged:
    merged = _aggregate_by_key(ragged.flat(sent["keys"]), ragged.flat(sent["firsts"]))
    merged.several[merged.codes[ragged.flat(sent["several"])]] = True
    return merged


def _aggregate_by_key(keys: np.ndarray, doc_ids: np.ndarray) -> _Merged:
    encoded = pa.array(keys).dictionary_encode()
    distinct_keys = ragged.to_numpy(encoded.dictionary)
    codes = ragged.to_numpy(encoded.indices)
    min_doc_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_shared = np.zeros(len(distinct_keys), bool)
    is_shared[codes[doc_ids != min_doc_ids[codes]]] = True
    return _Merged(distinct_keys, codes, min_doc_ids, is_shared)


def _pack_by_destination(
    name: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per destination, with its entries collected into list columns."""
    order = np.argsort(destinations, kind="stable")
    offsets = ragged.find_run_offsets(destinations[order])
    list_columns = {
        key: ragged.to_list_array(values[order], offsets)
        for key, values in columns.items()
    }
    return pa.table({name: destinations[order[offsets[:-1]]], **list_columns})
