"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents``
schema. ``labels`` and ``benchmark`` are read from the dataset directory. The first stage drops
documents that have no ``doc_id`` or no words.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from thermocline.llm import quality
from thermocline.llm.decontamination import find_leaks
from thermocline.llm.jaccard import find_similarity_groups
from thermocline.llm.packing import pack
from thermocline.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from thermocline.llm.shingles import SimilarityThreshold
from thermocline.llm.substrings import remove_duplicate_substrings
from thermocline.operators.rows import named, require
from thermocline.operators.skew import skew_aware_join
from thermocline.session import materialize, scratch_folder
from thermocline.sources.datasets import load

NEAR_DUPLICATE_SIMILARITY = SimilarityThreshold(words=5, percent=80)
MIN_REPEATED_WORDS = 50


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop the documents it rejects."""
    predictions = quality.classify(docs, load(spark, sf_dir, "labels"))
    return _exclude_docs(docs, predictions.where(col("predicted") == 0))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` in each group."""
    groups = find_similarity_groups(docs, NEAR_DUPLICATE_SIMILARITY)
    return _exclude_docs(docs, groups.where(col("doc_id") != col("component_id")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each long passage only in its first document, and drop documents this leaves empty."""
    other_columns = [name for name in docs.columns if name != "text"]
    nested_docs = docs.select(
        "doc_id", "text", struct(*map(named, other_columns)).alias("others")
    )
    deduplicated = remove_duplicate_substrings(nested_docs, MIN_REPEATED_WORDS)
    is_modified = col("n_removed") > 0
    columns = {name: col("others")[name] for name in other_columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    remaining = deduplicated.where(~is_modified | (col("n_removed") < col("n_words")))
    return remaining.select(*(columns[name].alias(name) for name in docs.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return _exclude_docs(
        docs, find_leaks(docs, load(spark, sf_dir, "benchmark")).where("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence."""
    return pack(build_training_pieces(docs), SEQUENCE_TOKENS).pieces


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the session's shared scratch space."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    remaining = skew_aware_join(
        require(docs, "doc_id"), excluded_ids, ["doc_id"], "anti"
    )
    return remaining.select(*map(named, docs.columns))
