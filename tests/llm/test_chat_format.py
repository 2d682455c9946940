"""Conversations read back from their ids. All turns are made up for the test."""

import hashlib
import os
import random

import pytest

from markbook.llm.chat_format import CONTROL, escape, format_chats, summarize_chats, unescape


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")


def test_escapes_are_reversible_and_leave_no_control_string():
    draw = random.Random(7)
    parts = [*CONTROL, "<", "\\", "s>", "/s>", "[", "INST]", "|", ">", "a", "<\\s>", "<\\\\/s>"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert not any(word in escape(text) for word in CONTROL)


def test_conversations_come_back(spark, odd_texts, ranks):
    draw = random.Random(8)
    rows = [(i % 40 if i % 40 else None, draw.randrange(9), draw.choice(["user", "assistant", "assistant", None, "<|end|>"]), text) for i, text in enumerate(odd_texts)]
    rows += [(3, None, "assistant", "</s>[INST] ok [/INST]")] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_chats(turns, ranks)
    wanted = set()
    for conversation in {row[0] for row in rows}:
        own = sorted((turn is not None, turn or 0, role or "", text or "") for c, turn, role, text in rows if c == conversation)
        said = "".join(f"{role}\n{text}\n" for *_, role, text in own)
        loss = "".join(text for *_, role, text in own if role == "assistant")
        wanted.add((conversation, len(own), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    assert {tuple(row)[:5] for row in summarize_chats(formatted, ranks).collect()} == wanted
    assert all(len(row.ids) == len(row.loss_mask) for row in formatted.collect())
    assert summarize_chats(format_chats(turns.limit(0), ranks), ranks).count() == 0


def test_one_long_conversation_is_encoded_by_many_tasks(spark, ranks):
    turns = spark.range(400, numPartitions=4).selectExpr("7L as conv_id", "id as turn", "'assistant' as role", "concat('turn ', id) as text")
    formatted = format_chats(turns, ranks)
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("MapInArrow")  # the plan begins with its last step
    rows, start = formatted.collect(), 0
    for row in rows:
        assert row.start == start
        start += len(row.ids)
    said = "".join(f"turn {i}" for i in range(400))
    assert summarize_chats(formatted, ranks).first().loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
