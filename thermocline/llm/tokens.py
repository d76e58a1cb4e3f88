"""Tokenize documents and split them into chunks that fit a training sequence."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from thermocline.llm import ragged
from thermocline.llm.batches import doc_id, slices, sanitize_text
from thermocline.llm.words import between

ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 64 << 20
_WORDS_PER_TEXT = 256


class CachingTokenizer:
    """A tokenizer that caches token ids per word.

    Byte-level BPE never merges across a space followed by a visible character, so each distinct word
    only needs to be tokenized once. Other tokenizer types bypass the cache and encode full texts.
    Special token strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _splits_at_spaces(self._tokenizer, vocabulary)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            return self._tokenize(texts)
        data, text_offsets = ragged.to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data[1:])] = (
            data[:-1] == ord(" ")
        ) & _starts_visible_character(data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = ragged.to_string_array(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ragged.flat(ids),
            ragged.to_numpy(ids.offsets)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, caching any misses. ``words`` must be distinct."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(ragged.to_numpy(input_indices.is_valid()))
        cache_indices[ragged.to_numpy(input_indices.drop_null())] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize_words(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in concatenated batches, then split the ids per word by token byte length."""
        data, word_offsets = ragged.to_utf8_buffer(words)
        second_bytes = np.append(data, 0).astype(np.uint8)[word_offsets[:-1] + 1]
        joins_previous = (
            data[word_offsets[:-1]] == ord(" ")
        ) & _starts_visible_character(second_bytes)
        joins_previous &= np.diff(word_offsets) > 1
        joins_previous[::_WORDS_PER_TEXT] = False
        ids, _ = self._tokenize(
            ragged.to_string_array(data, word_offsets[np.append(~joins_previous, True)])
        )
        token_offsets = ragged.counts_to_offsets(self._token_bytes[ids])
        return ragged.to_list_array(ids, np.searchsorted(token_offsets, word_offsets))

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), ragged.counts_to_offsets(
            list(map(len, ids))
        )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks of up to ``max_length`` tokens.

    ``tokenizer_path`` is a local tokenizer JSON file. Returns ``doc_id``, ``piece`` (the zero-based
    chunk index), ``start`` (the token offset in the document), ``length``, and ``ids`` as
    little-endian uint32 values. Only a document's first chunk can be partial. Null text is treated as
    empty and yields only ``end_id``. Each row is chunked independently, regardless of ``doc_id``;
    other columns are not read.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in slices(batches, _SLICE_BYTES):
            tokenizer = tokenizer or CachingTokenizer(tokenizer_json)
            ids, offsets = tokenizer.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _build_chunk_batch(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        tokenize_partition, _CHUNK_SCHEMA
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths.astype(np.int64) // max_length)
    row_indices = ragged.get_parent_indices(chunk_counts)
    chunk_indices = ragged.concat_ranges(0, chunk_counts)
    stops = (
        doc_lengths[row_indices]
        - (chunk_counts[row_indices] - 1 - chunk_indices) * max_length
    )
    lengths = np.minimum(stops, max_length)
    byte_offsets = ID_TYPE.itemsize * ragged.counts_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": ragged.to_string_array(token_ids, byte_offsets, binary=True),
        }
    )


def _starts_visible_character(data: np.ndarray) -> np.ndarray:
    """Flag bytes that cannot start whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3."""
    return between(data, "!", "~") | between(data, "\xc3", "\xe0") | (data >= 0xE4)


def _splits_at_spaces(
    tokenizer: tokenizers.Tokenizer, vocabulary: dict[str, int]
) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(tokenizer.model, tokenizers.models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and all(token.special for token in added_tokens)
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
    )
