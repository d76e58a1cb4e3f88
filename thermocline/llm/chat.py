"""Format conversations for training, with a loss mask, and parse them back for auditing.

Each batch of turns is formatted column by column. Segment lengths determine the byte offsets, and
the delimiters, roles and texts are scattered into a single preallocated Arrow buffer.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermocline.llm import ragged
from thermocline.llm.batches import ROW_BYTES, slices, sanitize_text
from thermocline.operators.skew import skew_aware_join
from thermocline.session import materialize
from thermocline.settings import Setting

# Conversations above this size are formatted by multiple tasks and returned in consecutive parts.
CHAT_BYTES = Setting("spark.thermocline.llm.chatBytes", 8 << 20)

_ESCAPE = "\\"
_FORMATTED_SCHEMA = (
    "conv_id long, part long, text string, loss array<struct<start: long, stop: long>>"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that lays out each turn as ``opening``, role, ``divider``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each string in ``controls``. Every delimiter must contain a control string, so
    escaped text cannot be mistaken for a delimiter.
    """

    opening: str = "<s>[INST] "
    divider: str = " [/INST]\n"
    closing: str = "</s>\n"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError("A control string needs two characters, and no backslash")
        if any(
            control[0] in other[1:]
            for control in self.controls
            for other in self.controls
        ):
            raise ValueError(
                "A control string's first character may not occur further into one"
            )
        for delimiter in (self.opening, self.divider, self.closing):
            if not any(control in delimiter for control in self.controls):
                raise ValueError(f"The mark {delimiter!r} holds no control string")

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Return the unescaped role and text of each turn."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.divider))) for turn in turns]


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one ``text`` per conversation.

    ``loss`` lists the code point ranges to train on: the texts of the trained role. ``whole`` is
    true unless the conversation exceeds ``CHAT_BYTES``. An oversized conversation is split at turn
    boundaries; concatenate its rows in ``part`` order to reconstruct it.

    Turns are ordered by ``turn``, nulls last, then by role and text. A null role or text is treated
    as empty, duplicate rows become repeated turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are not read.
    """
    turns = turns.select(
        col("conv_id").cast("long"), "turn", sanitize_text("role"), sanitize_text()
    )
    sort_order = [asc("conv_id"), asc_nulls_last("turn"), asc("role"), asc("text")]

    def sort_and_format(df: DataFrame, whole: bool) -> DataFrame:
        def format_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            rebatched = (
                _rebatch_by_conversation(slices(batches)) if whole else slices(batches)
            )
            for batch_index, batch in enumerate(rebatched):
                yield _format_batch(
                    batch,
                    template,
                    part=0 if whole else partition_id << 32 | batch_index,
                )

        sorted_df = df.sortWithinPartitions(sort_order).select(
            "conv_id", "role", "text"
        )
        return sorted_df.mapInArrow(format_partition, _FORMATTED_SCHEMA).withColumn(
            "whole", lit(whole)
        )

    keyed_turns = turns.withColumn("key", xxhash64("conv_id"))
    total_bytes = F.sum(
        octet_length("role").cast("long") + octet_length("text") + ROW_BYTES
    )
    sizes = keyed_turns.groupBy("key").agg(total_bytes.alias("size"))
    oversized_keys = materialize(
        sizes.where(col("size") > CHAT_BYTES.of(turns.sparkSession)).drop("size")
    )
    if oversized_keys.isEmpty():
        return sort_and_format(turns.repartition("conv_id"), whole=True)
    regular_df = skew_aware_join(
        keyed_turns, oversized_keys, ["key"], "anti"
    ).repartition("conv_id")
    oversized_df = skew_aware_join(
        keyed_turns, oversized_keys, ["key"], "semi"
    ).repartitionByRange(*sort_order)
    return sort_and_format(regular_df, whole=True).union(
        sort_and_format(oversized_df, whole=False)
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and hash their turns and the text in their loss spans.

    ``turns_sha256`` covers the role, a line feed, the text and a line feed for each turn. Hashing
    is sequential, so the parts of an oversized conversation are streamed through a single task, one
    slice at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in batch.to_pylist())
        records = []
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            records.append({"conv_id": conv_id} | _compute_digests(parts, template))
            if len(records) == 4096:
                yield pa.RecordBatch.from_pylist(records, schema)
                records = []
        yield pa.RecordBatch.from_pylist(records, schema)

    oversized_df = formatted.where(~col("whole")).repartition("conv_id")
    ordered_df = formatted.where("whole").union(
        oversized_df.sortWithinPartitions("conv_id", "part")
    )
    return ordered_df.select("conv_id", "text", "loss").mapInArrow(
        audit_partition, _AUDIT_SCHEMA
    )


def _get_conversation_offsets(batch: pa.RecordBatch) -> np.ndarray:
    conv_ids = batch["conv_id"]
    return ragged.find_run_offsets(
        ragged.to_numpy(conv_ids.fill_null(0)), ragged.to_numpy(conv_ids.is_null())
    )


def _rebatch_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align batches to conversation boundaries.

    Each batch's last conversation is buffered, because it may continue in the next batch.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_conv_start = _get_conversation_offsets(batch)[-2]
        if last_conv_start:
            yield batch.slice(0, last_conv_start)
        pending = [batch.slice(last_conv_start)]
    yield from pending


def _format_batch(
    turns: pa.RecordBatch, template: ChatTemplate, part: int
) -> pa.RecordBatch:
    delimiters = template.opening, template.divider, template.closing
    opening, divider, closing = (
        pa.repeat(delimiter, len(turns)) for delimiter in delimiters
    )
    role = template.escape(turns["role"])
    text = template.escape(turns["text"])
    segments = [opening, role, divider, text, closing]
    num_segments, text_index = len(segments), 3

    source_buffers = [ragged.to_utf8_buffer(segment) for segment in segments]
    byte_lengths = np.column_stack([np.diff(offsets) for _, offsets in source_buffers])
    byte_offsets = ragged.counts_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for index, (data, _) in enumerate(source_buffers):
        output[
            ragged.concat_ranges(
                byte_offsets[index:-1:num_segments], byte_lengths[:, index]
            )
        ] = data

    conv_offsets = _get_conversation_offsets(turns)
    char_lengths = np.column_stack(
        [ragged.to_numpy(pc.utf8_length(segment)) for segment in segments]
    )
    char_offsets = ragged.counts_to_offsets(char_lengths.ravel())
    conv_char_starts = np.repeat(
        char_offsets[conv_offsets[:-1] * num_segments], np.diff(conv_offsets)
    )
    trained_turns = np.flatnonzero(
        ragged.to_numpy(pc.equal(turns["role"], template.trained_role))
    )
    starts = (
        char_offsets[trained_turns * num_segments + text_index]
        - conv_char_starts[trained_turns]
    )
    stops = starts + char_lengths[trained_turns, text_index]
    loss_spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(conv_offsets[:-1]),
            "part": np.full(len(conv_offsets) - 1, part),
            "text": ragged.to_string_array(
                buffer, byte_offsets[conv_offsets * num_segments]
            ),
            "loss": ragged.to_list_array(
                loss_spans, np.searchsorted(trained_turns, conv_offsets)
            ),
        }
    )


def _compute_digests(parts: Iterator[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss"]:
            text = template.unescape(part["text"][span["start"] : span["stop"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
