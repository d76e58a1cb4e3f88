"""Predefined jobs that apply each operator to the tables in a dataset directory.

The jobs read ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Vocabulary files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from thermocline.llm import language, likelihood, quality, search
from thermocline.llm.decontamination import find_leaks
from thermocline.llm.jaccard import find_similarity_groups
from thermocline.llm.lattice import Vocabulary
from thermocline.llm.packing import pack
from thermocline.llm.sharding import shuffle_into_shards
from thermocline.llm.shingles import SimilarityThreshold
from thermocline.llm.substrings import remove_duplicate_substrings
from thermocline.llm.tokens import tokenize_and_chunk
from thermocline.sources.datasets import load

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
NUM_SHARDS = 24


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = language.detect_language(
        docs, language.learn_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on three quarters of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = quality.classify(
        docs, load(spark, data_dir, "labels").where(~held_out)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on 90% of the documents."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    counts = likelihood.count_words(docs, training=~held_out)
    vocabulary = Vocabulary.from_sentencepiece(
        _get_vocabulary_path("piece_bpe_32k.model")
    )
    return likelihood.score(docs, counts, likelihood.fit(counts, vocabulary)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.training_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    return find_similarity_groups(
        load(spark, data_dir, "documents"), SimilarityThreshold(words=3, percent=90)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        load(spark, data_dir, "documents").select("doc_id", "text"), window=13
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into sequences, with a checksum of each chunk's token ids."""
    chunks = build_training_pieces(load(spark, data_dir, "documents"))
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and include the match details."""
    return find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by inner product for every 100th embedding."""
    vectors = search.quantise(load(spark, data_dir, "embeddings"))
    return search.top_k(
        search.build_index(vectors), vectors.where(col("vec_id") % 100 == 0)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards balanced by row count and return the assignments.

    Changing the shard count requires a full reshuffle, so ``grown_shard`` is always null.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    return shuffle_into_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE and chunk them to fit a training sequence."""
    return tokenize_and_chunk(
        docs, _get_vocabulary_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _get_vocabulary_path(filename: str) -> str:
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
