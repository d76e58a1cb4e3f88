"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from thermocline.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "12345 67 !!! ...",
    "no\u00a0break\u2003space\x1cstays in\x00side words",
    "Ünïcödé 漢字かな 🙂🙂 İstanbul ß",
    "same " * 300,
    "ab " * 40 + "ab cd " * 40,
    "x" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket keys label pool slices tile side band score strength features count uses version "
    "training matches key part whole loss item piece start length ids rank row source target file "
    "vector cells"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocabulary)) for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words with tokens that occur nowhere else."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus all of ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def _word(word_id: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu ya".split()
    return "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")
