"""Formatted windows of made-up conversations read back exactly."""

import hashlib
import random

import pytest

from quoteflow.llm import chat

PIECES = ["</s>", "<\\/s>", "[INST]", "[\\\\/INST]", "<|end|>", "<|text|>", "<", "[", "\\", "é", "hi there,", "\n", "|>"]


@pytest.fixture(scope="module")
def turns(spark):
    rng, rows = random.Random(8), []
    for conversation in range(24):
        first = rng.choice([0, 1000, -5])
        for turn in range(rng.choice([1, 2, 9, 60, 1500 if conversation % 8 == 0 else 5])):
            role = "system" if turn == 0 and conversation % 2 else rng.choice(["user", "assistant", "assistant", None])
            text = None if rng.random() < 0.05 else "".join(rng.choices(PIECES, k=rng.choice([0, 1, 9, 40])))
            rows += [(conversation, first + turn, role, text, "x")] * (2 if rng.random() < 0.03 else 1)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")


@pytest.mark.parametrize("budget", [120, 4096])
def test_windows_hold_every_turn_once(turns, budget):
    windows = chat.format_conversations(turns, budget=budget, history_tokens=budget // 8).cache()
    expected = {}
    for r in sorted(turns.collect(), key=lambda r: (r.turn, r.role or "", r.text or "")):
        expected.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert set(got) == set(expected)
    for conversation, said in expected.items():
        trained = "".join(text for role, text in said if role == "assistant")
        row = got[conversation]
        assert (row.n_turns, row.loss_chars) == (len(said), len(trained))
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
    if budget == 120:
        assert windows.where("n_repeated > 0").count() > 20


def test_later_windows_start_with_the_system_turn(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, i, "user" if i % 2 else "assistant", "word " * 30) for i in range(1, 12)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(df, budget=200, history_tokens=40).collect()
    assert len(windows) > 2
    assert all(w.text.startswith("<|turn|>system<|text|>be kind<|end|>") for w in windows)
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_far_turn_numbers_and_missing_ids(spark):
    rows = [(c, turn, role, f"{role} {turn}") for c in (1, None) for turn, role in (
        (0, "system"), (1, "user"), (1 << 44, "assistant"), ((1 << 62) + 1, "assistant"))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(df).collect()
    assert len(windows) == 6
    assert all(w.text.startswith("<|turn|>system<|text|>system 0<|end|>") for w in windows)
