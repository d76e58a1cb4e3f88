"""Deduplicate substrings across documents, keeping them in the earliest document.

Three Spark passes run over the same document blocks:

1. Recompress the texts and take the highest interior symbol of each word window as its anchor.
   Shuffle the anchors, about three per window length, to find those shared across documents.
2. Only windows with a shared anchor are duplicate candidates. Shuffle their hashes to verify them
   and find the minimum ``doc_id`` of each.
3. Remove windows that first occur in an earlier document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermocline.llm import ragged
from thermocline.llm.batches import doc_id
from thermocline.llm.blocks import DocumentBlocks, KeyPostings, lookup_min_doc_ids
from thermocline.llm.recompression import RangeHasher, anchors
from thermocline.llm.words import Words, hash_ngrams
from thermocline.operators.rows import named, require

_REMOVAL_STATS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
)


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, not the deduplicated text, and repeats within a document are kept.

    Returns the columns of ``docs`` with ``text`` deduplicated and its spacing preserved, plus
    ``n_words``, ``n_removed`` and ``removed`` (the removed ranges of word positions). Input columns
    with those names are replaced. Null text stays null and has no words. Rows with a null ``doc_id``
    are dropped; rows that share one are all returned and not deduplicated against each other.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    stats_schema = StructType.fromDDL(_REMOVAL_STATS_SCHEMA)
    retained_cols = [
        name for name in docs.columns if name.lower() not in stats_schema.names
    ]
    extra_cols = [
        name for name in retained_cols if name.lower() not in ("doc_id", "text")
    ]
    aliased_cols = [
        named(name).alias(f"carried_{index}") for index, name in enumerate(extra_cols)
    ]
    input_df = require(
        docs.select(doc_id(), col("text").cast("string"), *aliased_cols), "doc_id"
    )

    blocks = DocumentBlocks(input_df)
    shared_anchors = blocks.shared_keys(partial(_extract_anchor_keys, window))
    duplicate_keys = blocks.shared_keys(
        partial(_find_candidate_windows, window), shared_anchors
    )
    schema = StructType([*input_df.schema, *stats_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    deduped_df = blocks.apply(
        lambda block, keys: _remove_duplicate_spans(window, block, keys).cast(
            arrow_schema
        ),
        schema,
        duplicate_keys,
    )
    return deduped_df.toDF("doc_id", "text", *extra_cols, *stats_schema.names).select(
        *map(named, retained_cols), *stats_schema.names
    )


def _extract_windows(
    window: int, block: pa.Table
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return a block's words, plus the start position and ``doc_id`` of each window."""
    words = Words.of(block["text"])
    starts, counts = words.windows(window)
    return words, starts, np.repeat(ragged.to_numpy(block["doc_id"]), counts)


def _extract_anchor_keys(window: int, block: pa.Table) -> KeyPostings:
    words, starts, doc_ids = _extract_windows(window, block)
    keys = anchors(words.names(), starts, window)
    run_starts = ragged.find_run_offsets(keys, doc_ids)[:-1]
    return KeyPostings(doc_ids[run_starts], keys[run_starts], routes=keys[run_starts])


def _find_candidate_windows(
    window: int, block: pa.Table, symbols: pa.Table
) -> KeyPostings:
    words, starts, doc_ids = _extract_windows(window, block)
    word_hashes = words.names()
    candidates, _ = lookup_min_doc_ids(anchors(word_hashes, starts, window), symbols)
    starts = starts[candidates]
    partition_keys = RangeHasher(word_hashes).of(starts, starts + window)
    return KeyPostings(
        doc_ids[candidates], hash_ngrams(word_hashes, window)[starts], partition_keys
    )


def _remove_duplicate_spans(
    window: int, block: pa.Table, duplicate_keys: pa.Table
) -> pa.Table:
    words, starts, doc_ids = _extract_windows(window, block)
    matches, min_doc_ids = lookup_min_doc_ids(
        hash_ngrams(words.names(), window)[starts], duplicate_keys
    )
    starts = starts[matches[min_doc_ids < doc_ids[matches]]]

    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    span_offsets = ragged.find_run_offsets(
        row_indices, np.cumsum(np.diff(starts, prepend=0) > window)
    )
    span_starts = starts[span_offsets[:-1]]
    span_stops = starts[span_offsets[1:] - 1] + window
    row_indices = row_indices[span_offsets[:-1]]
    row_offsets = np.searchsorted(row_indices, np.arange(len(block) + 1))
    removed_spans = pa.StructArray.from_arrays(
        [
            span_starts - words.bounds[row_indices],
            span_stops - words.bounds[row_indices],
        ],
        ["start", "stop"],
    )

    deduped_texts = _drop_word_ranges(
        words, span_starts, span_stops, row_indices, row_offsets
    )
    columns = {name: block[name] for name in block.column_names if name != "block"}
    columns["text"] = pc.if_else(block["text"].is_valid(), deduped_texts, None)
    columns["n_words"] = words.counts
    columns["n_removed"] = ragged.sum_segments(span_stops - span_starts, row_offsets)
    columns["removed"] = ragged.to_list_array(removed_spans, row_offsets)
    return pa.table(columns)


def _drop_word_ranges(
    words: Words,
    starts: np.ndarray,
    stops: np.ndarray,
    row_indices: np.ndarray,
    row_offsets: np.ndarray,
) -> pa.Array:
    """Return the texts with the given word ranges and their trailing whitespace removed."""
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[stops],
        words.text_bounds[row_indices + 1],
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    text_offsets = (
        words.text_bounds
        - ragged.counts_to_offsets(byte_ends - byte_starts)[row_offsets]
    )
    return ragged.to_string_array(words.data[keep_mask], text_offsets)
