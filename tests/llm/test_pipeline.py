"""Test stages on a synthetic corpus with one defect type each, and all queries on empty tables."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import replace_random_words, generate_text
from tests.llm.test_packing import (
    count_gapless_sequences,
    encode_with_reference_tokenizer,
)
from thermocline.llm import queries

TABLES = ("documents", "labels", "benchmark", "embeddings")


def write_tables(output_dir: Path, schema_dir: str, **rows_by_table: list[dict]) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        if name == "documents":
            schema = pa.schema(
                [*schema, ("n_removed", pa.string()), ("predicted", pa.string())]
            )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_removes_its_target_defect(spark, sample_dir, tmp_path):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)} | {
        20: generate_text(20, 20_000)
    }
    passage = generate_text(100, 60)
    benchmark_text = generate_text(101, 30)
    clean |= {
        21: f"{generate_text(21, 90)} {passage}",
        22: f"{generate_text(22, 90)} {passage[:200]}",
    }
    low_quality = {
        30 + n: generate_text(30 + n, 90).upper().replace(" ", "!! ") for n in range(6)
    }
    low_quality |= {36: None, 37: " ", None: generate_text(38, 90)}
    duplicates = {40: clean[1], 41: replace_random_words(clean[2], 1, 2)}
    substring_duplicates = {50: f"{generate_text(50, 90)}\n{passage} tail", 51: passage}
    contaminated = {
        60: f"{generate_text(60, 90)} {benchmark_text} {generate_text(61, 20)}"
    }
    texts = clean | low_quality | duplicates | substring_duplicates | contaminated
    data_dir = write_tables(
        tmp_path,
        sample_dir,
        documents=[
            {
                "doc_id": doc_id,
                "text": text,
                "n_chars": len(text or ""),
                "n_removed": "extra",
            }
            for doc_id, text in texts.items()
        ],
        labels=[
            {"doc_id": n, "quality": int(n < 30)} for n in [*range(10), 30, 31, 32]
        ],
        benchmark=[{"item_id": 0, "text": benchmark_text}],
    )

    trimmed = {50: f"{generate_text(50, 90)}\ntail"}
    expected_by_stage = [
        clean | duplicates | substring_duplicates | contaminated,
        clean | substring_duplicates | contaminated,
        clean | trimmed | contaminated,
        clean | trimmed,
    ]
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(filters, expected_by_stage, strict=True):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        actual = docs_df.collect()
        assert docs_df.dtypes == source_df.dtypes and len(actual) == len(expected), name
        assert {doc.doc_id: doc.text for doc in actual} == expected, name
        assert all(
            doc.n_chars == len(doc.text) and doc.n_removed == "extra" for doc in actual
        )

    chunks = sorted(pack(spark, docs_df, data_dir).collect())
    token_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
    assert token_ids == [
        token
        for doc_tokens in encode_with_reference_tokenizer(
            list(expected_by_stage[-1].values())
        )
        for token in [*doc_tokens, 2]
    ]
    assert count_gapless_sequences(chunks, 1024) < len(chunks)


@pytest.mark.parametrize(
    "query",
    [
        queries.language_id,
        queries.lm_scores,
        queries.nearest_vectors,
        queries.document_shards,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path, query):
    assert query(spark, write_tables(tmp_path, sample_dir)).collect() == []
