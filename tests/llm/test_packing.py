"""Test token IDs against the reference tokenizer and bin packing against optimal solutions."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.conftest import get_env_dir_or_skip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from thermocline.llm import packing, queries
from thermocline.llm.bins import best_fit_decreasing, lower_bound
from thermocline.llm.tokens import CachingTokenizer, tokenize_and_chunk
from thermocline.session import create_local_df
from thermocline.sources.datasets import load

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "é",
    "漢",
]
FRAGMENTS += ["the", "ll", "42", "!?", "🙂", "—", "<|endoftext|>"]


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    return f"{get_env_dir_or_skip('TOKENIZER_DIR')}/{name}"


def encode_with_reference_tokenizer(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [(*loads, first)]
    candidates += [
        (*loads[:i], load + first, *loads[i + 1 :]) for i, load in enumerate(loads)
    ]
    return min(
        compute_min_bins(rest, capacity, c) for c in candidates if max(c) <= capacity
    )


def count_gapless_sequences(chunks: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for segments in sequences.values():
        offsets, lengths = zip(*sorted(segments))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference(name):
    rng = random.Random(0)
    tokenizer = CachingTokenizer(Path(vocabulary(name)).read_text(encoding="utf-8"))
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(4_000)
    ]
    texts = [
        "",
        *random_texts,
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 3_000),
        *random_texts[:50],
    ]
    actual = []
    for start, stop in pairwise([0, 1, 500, 4_001, len(texts) - 50, len(texts)]):
        token_ids, offsets = tokenizer.encode(pa.array(texts[start:stop]))
        actual += [
            token_ids[doc_start:doc_stop].tolist()
            for doc_start, doc_stop in pairwise(offsets)
        ]
    assert actual == encode_with_reference_tokenizer(texts, name)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.sampled_from([20, 21]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
    assert (
        -(-sum(lengths) // capacity)
        <= bound
        <= compute_min_bins(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.bincount([51] * 10, minlength=101)) == 10
    assert lower_bound(np.bincount([34] * 10, minlength=101)) == 5


def test_best_fit_selects_fullest_feasible_bin():
    assert best_fit_decreasing(np.array([12, 9, 9, 2]), 20).tolist() == [0, 1, 1, 1]


def test_exchange_rounds_reduce_sequence_count(spark):
    rng = random.Random(0)
    rows = [(rng.choice([19, 23, 27, 31, 37, 44]),) for _ in range(1_500)]
    chunks_df = add_conflicting_columns(create_local_df(spark, rows, "length long"))
    chunks_df = chunks_df.withColumn("offset", lit("old"))
    baseline, repacked = (
        packing.pack(chunks_df, 100, 150, exchanges) for exchanges in (0, 3)
    )
    assert repacked.lower_bound <= repacked.sequences < baseline.sequences
    packed_chunks = repacked.pieces.collect()
    assert count_gapless_sequences(packed_chunks, 100) == repacked.sequences
    assert (
        sorted((chunk.length,) for chunk in packed_chunks) == sorted(rows)
        and packed_chunks[0].item == "extra"
    )


@pytest.mark.parametrize(
    ("lengths", "fewest"), [([10] * 5, 5), ([10, 6, 10, 4] * 50, 150)]
)
def test_full_length_chunks_get_dedicated_sequences(spark, lengths, fewest):
    chunks_df = create_local_df(
        spark, enumerate(lengths), "number long, length long"
    ).repartition(3)
    packed = packing.pack(chunks_df, 10)
    packed_chunks = packed.pieces.collect()
    assert count_gapless_sequences(packed_chunks, 10) == packed.sequences == fewest
    assert sorted(chunk[:2] for chunk in packed_chunks) == list(enumerate(lengths))


def test_pack_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_local_df(spark, [(0,), (None,), (11,), (10,)], "length long"), 10
        )


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31]),
        (3, "one"),
        (None, "no id"),
    ]
    packed = packing.pack(
        tokenize_and_chunk(documents(spark, rows), vocabulary(), 16, end_id=2), 16
    )
    actual = [
        (
            segment.doc_id,
            np.frombuffer(row.ids, "<u4")[segment.offset :][: segment.length].tolist(),
        )
        for row in packing.sequences(packed.pieces).collect()
        for segment in row.segments
    ]
    expected = [
        (doc_id, [*token_ids, 2][max(stop - 16, 0) : stop])
        for (doc_id, _), token_ids in zip(
            rows, encode_with_reference_tokenizer([text for _, text in rows])
        )
        for stop in range(len(token_ids) + 1, 0, -16)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_query_packs_all_documents_no_worse_than_global_best_fit(spark, medium_dir):
    docs = load(spark, medium_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: [*token_ids, 2]
        for doc, token_ids in zip(
            docs, encode_with_reference_tokenizer([doc.text for doc in docs])
        )
    }
    chunks = sorted(queries.packed_pieces(spark, medium_dir).collect())
    next_offsets = defaultdict(int)
    for chunk in chunks:
        token_ids = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
        )
        assert chunk.start == next_offsets[
            chunk.doc_id
        ] and chunk.ids_crc32 == zlib.crc32(token_ids)
        assert chunk.piece == -(-chunk.start // 1024) and (
            chunk.piece == 0 or chunk.length == 1024
        )
        next_offsets[chunk.doc_id] += chunk.length
    assert next_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }

    free_capacities = []
    for length in sorted((chunk.length for chunk in chunks), reverse=True):
        if feasible := [capacity for capacity in free_capacities if capacity >= length]:
            free_capacities.remove(min(feasible))
        free_capacities.append(min(feasible, default=1024) - length)
    bound = lower_bound(np.bincount([chunk.length for chunk in chunks]))
    assert bound <= count_gapless_sequences(chunks, 1024) <= len(free_capacities)
