"""Language identification using rank-order n-gram profiles.

The method is from Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks
the most frequent character n-grams. Each text is assigned the language whose profile has the
smallest out-of-place distance from the text's own profile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from thermocline.llm import ragged
from thermocline.llm.batches import doc_id, map_slices, sanitize_text
from thermocline.llm.words import mix64
from thermocline.operators.rows import require

UNDETERMINED = "und"

# More distinct labels than this suggests the wrong column, and would be too large to broadcast.
MAX_LANGUAGES = 8192

# Pack the n-gram hash and text index into one 64-bit key so a single sort can count them.
_GRAM_BITS = 44
_GRAM_MASK = (1 << _GRAM_BITS) - 1

# Salt buckets for the first top-k pass, so no single task ranks all of a language's n-grams.
_FREQUENCY_LEVELS = 32

# Small slices keep the sorts within the CPU cache.
_SLICE_BYTES = 128 << 10


@dataclass(frozen=True)
class LanguageProfiles:
    """Top n-gram hashes for each language, in descending order of frequency."""

    grams: dict[str, np.ndarray]
    size: int
    longest: int


def learn_profiles(
    docs: DataFrame, size: int = 400, longest: int = 4
) -> LanguageProfiles:
    """Count the 1- to ``longest``-grams of every ``text`` and keep the top ``size`` per ``lang``.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram hash.
    """

    def count_batch(batch: pa.RecordBatch) -> dict:
        languages = batch["lang"].dictionary_encode()
        lang_ids, ngrams, counts = _count_ngrams(
            batch["text"], ragged.to_numpy(languages.indices), longest
        )
        return {
            "lang": languages.dictionary.take(lang_ids),
            "gram": ngrams,
            "count": counts,
        }

    labelled = require(docs.select(col("lang").cast("string"), sanitize_text()), "lang")
    counts = map_slices(
        labelled, count_batch, "lang string, gram long, count long", 8 * _SLICE_BYTES
    )
    top_df = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    for keys in (["lang", col("gram") % _FREQUENCY_LEVELS], ["lang"]):
        rank = row_number().over(
            Window.partitionBy(keys).orderBy(desc("count"), "gram")
        )
        top_df = top_df.withColumn("rank", rank).where(col("rank") <= size)
    ranked_ngrams = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles = (
        top_df.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} different values"
        )
    return LanguageProfiles(
        {lang: np.array(ngrams) for lang, ngrams in profiles}, size, longest
    )


def detect_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and a ``score`` for each row.

    The score is 1 minus the out-of-place distance normalised by its maximum. Ties go to the
    language that sorts first. Null texts and texts with no letters get ``und`` with score 0, as
    do all texts if there are no profiles. Other columns are not read.
    """
    labels = pa.array([UNDETERMINED, *profiles.grams])
    vocab = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.grams.values()]))
    profile_indices = [
        np.searchsorted(vocab, ngrams) for ngrams in profiles.grams.values()
    ]

    def predict(batch: pa.RecordBatch) -> dict:
        rows, ngrams, ranks = _build_text_profiles(batch["text"], profiles)
        vocab_ids = (
            pc.index_in(pa.array(ngrams), pa.array(vocab))
            .fill_null(len(vocab))
            .to_numpy()
        )
        max_dist = profiles.size * np.maximum(
            np.bincount(rows, minlength=len(batch)), 1
        )
        scores = np.zeros((len(labels), len(batch)))
        for lang_id, indices in enumerate(profile_indices, 1):
            rank_lookup = np.full(len(vocab) + 1, 2 * profiles.size)
            rank_lookup[indices] = np.arange(len(indices))
            out_of_place = np.minimum(
                np.abs(rank_lookup[vocab_ids] - ranks), profiles.size
            )
            scores[lang_id] = (
                np.bincount(rows, profiles.size - out_of_place, len(batch)) / max_dist
            )
        scores[0, rows] = -1
        best = scores.argmax(0)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(best),
            "score": np.maximum(scores.max(0), 0),
        }

    schema = "doc_id long, lang_pred string, score double"
    return map_slices(
        docs.select(doc_id(), sanitize_text()), predict, schema, _SLICE_BYTES
    )


def _build_text_profiles(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and rank of each text's most frequent n-grams."""
    rows, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)), profiles.longest)
    order = np.argsort((rows << 32) - counts, kind="stable")
    offsets = ragged.find_run_offsets(rows)
    lengths = np.minimum(np.diff(offsets), profiles.size)
    top_indices = order[ragged.concat_ranges(offsets[:-1], lengths)]
    return rows[top_indices], ngrams[top_indices], ragged.concat_ranges(0, lengths)


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, longest: int
) -> tuple[np.ndarray, ...]:
    """Count n-grams per group of texts and return arrays of (group id, hash, count).

    N-grams are taken within words of lower-cased letters and may include the space on either side.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    charset = np.flatnonzero(np.bincount(codepoints))
    letters = charset[[chr(codepoint).isalpha() for codepoint in charset]]
    hash_lookup = np.full(charset[-1] + 1, mix64(np.array([ord(" ")]))[0])
    hash_lookup[letters] = mix64(letters)
    char_hashes = hash_lookup[codepoints]
    is_letter = char_hashes != hash_lookup[ord(" ")]

    key_prefixes = np.repeat(
        group_ids.astype(np.uint64) << _GRAM_BITS, list(map(len, padded))
    )
    ngrams = char_hashes
    is_valid = is_letter
    keys = []
    for length in range(1, longest + 1):
        keys.append((key_prefixes[: len(ngrams)] | ngrams >> 64 - _GRAM_BITS)[is_valid])
        ngrams = ngrams[:-1] * np.uint64(31) + char_hashes[length:]
        if length == 1:
            is_valid = is_valid[:-1] | is_valid[1:]
        else:
            is_valid = is_valid[:-1] & is_letter[length - 1 : -1]
    keys = np.concatenate(keys).view(np.int64)
    keys.sort()
    offsets = ragged.find_run_offsets(keys)
    unique_keys = keys[offsets[:-1]]
    return unique_keys >> _GRAM_BITS, unique_keys & _GRAM_MASK, np.diff(offsets)
