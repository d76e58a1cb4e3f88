"""Test that chat formatting round-trips exactly. All chat turns defined here are synthetic."""

import hashlib
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from thermocline.llm import chat
from thermocline.session import create_local_df
from thermocline.sources.datasets import load

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    " [/INST]\n",
    "\\",
    "<",
    "/s>",
    "<\\/s>",
    "\n",
    "é🙂",
    "ok",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def compute_expected_audit(rows: list[tuple]) -> dict:
    def sort_key(row: tuple) -> tuple:
        conv_id, turn, role, text = row
        return (
            str(conv_id),
            turn is None,
            turn or 0,
            (role or "").encode(),
            (text or "").encode(),
        )

    expected = {}
    for conv_id, conv_rows in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected[conv_id] = (len(turns), next(digests), len(loss_text), next(digests))
    return expected


def test_formats_single_conversation_with_loss_spans(spark):
    rows = [(1, 1, "assistant", "é</s>"), (1, 0, "user", "hi")]
    (result,) = chat.format_chats(create_local_df(spark, rows, TURNS_SCHEMA)).collect()
    assert result.text == (
        "<s>[INST] user [/INST]\nhi</s>\n<s>[INST] assistant [/INST]\né<\\/s></s>\n"
    )
    assert [result.text[start:stop] for start, stop in result.loss] == ["é<\\/s>"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            EDGE_CASE_TEXT_STRATEGY | st.just("assistant"), EDGE_CASE_TEXT_STRATEGY
        ),
        min_size=1,
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection(turns):
    template, (roles, texts) = chat.ChatTemplate(), zip(*turns)
    batch = pa.record_batch({"conv_id": [7] * len(turns), "role": roles, "text": texts})
    (row,) = chat._format_batch(batch, template, part=0).to_pylist()
    assert template.parse(row["text"]) == turns
    assert all(
        row["text"].count(control) == len(turns) for control in template.controls
    )
    loss_texts = [
        template.unescape(row["text"][span["start"] : span["stop"]])
        for span in row["loss"]
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_edge_case_rows_and_oversized_conversations_round_trip(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, None),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    rows += [(None, 0, "user", "lost")] * 2 + [
        (0, 0, "user", "zero"),
        (4, 0, "user", "long " * 500_000),
    ]
    rows += [
        (3, turn // 2, ("user", "assistant")[turn % 2], f"t{turn}")
        for turn in range(2_000)
    ]
    limits = {
        chat.CHAT_BYTES.key: "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, limits):
        formatted = chat.format_chats(
            add_conflicting_columns(create_local_df(spark, rows, TURNS_SCHEMA))
        )
        parts = formatted.collect()
        audit_rows = chat.audit_chats(formatted).collect()

    assert {row.conv_id: row[1:5] for row in audit_rows} == compute_expected_audit(
        rows
    ) and len(audit_rows) == 6
    assert sorted(str(part.conv_id) for part in parts if part.whole) == [
        "0",
        "1",
        "2",
        "None",
    ]
    assert max(len(part.text) for part in parts if part.conv_id == 3) < 20_000
    assert sum(row.formatted_chars for row in audit_rows) == sum(
        len(part.text) for part in parts
    )


def test_sample_conversations_round_trip_with_custom_template(spark, sample_dir):
    template = chat.ChatTemplate(
        "<|turn|>", "<|says|>", "<|end|>", ("<|turn|>", "<|says|>", "<|end|>")
    )
    turns = load(spark, sample_dir, "conversations")
    audit_rows = chat.audit_chats(
        chat.format_chats(turns, template), template
    ).collect()
    assert {row.conv_id: row[1:5] for row in audit_rows} == compute_expected_audit(
        turns.collect()
    )


def test_template_rejects_delimiter_without_control_string():
    with pytest.raises(ValueError, match="no control string"):
        chat.ChatTemplate(divider=": ")
