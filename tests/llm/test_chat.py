"""Chat windows read back to the turns they were made of. All conversations here are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from receiptwise.llm import bpe, chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, window string"


def sample():
    rng = random.Random(8)
    pieces = ["<|turn|>user\n", "<|end|>", "<", "|", "<|", "<||", "\n", "\\n", "hello ", "ü ", "word ", "</s>[INST] "]
    text = lambda: "".join(rng.choices(pieces, k=rng.randrange(60)))
    rows = []
    for c in range(60):
        roles = (["system"] if c % 3 else []) + ["user", "assistant"] * rng.randrange(1, 40)
        rows += [(c, i, role, text(), "clash") for i, role in enumerate(roles)]
    rows += [(70, None, None, None, None), (71, 5, "odd\nrole\\", "x", None), (71, 5, "odd\nrole\\", "x", None)]
    rows += [(72, 0, "assistant", "long " * 30_000, None), (72, 1, "user", "", None), (None, 0, "assistant", "no id", None)]
    rows += [(73, i, "assistant", f"turn {i}", None) for i in range(3_000)]
    return rows


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_windows_read_back(spark):
    rows = sample()
    talks = defaultdict(list)
    for c, turn, role, text, _ in rows:
        talks[c].append((-1 if turn is None else turn, role or "", text or ""))
    expected = {}
    for c, turns in talks.items():
        turns.sort()
        learnt = [t for _, role, t in turns if role == "assistant"]
        expected[c] = (len(turns), digest(f"{r}\n{t}\n" for _, r, t in turns), sum(map(len, learnt)), digest(learnt))
    docs = spark.createDataFrame(rows, SCHEMA)
    windows = chat.format_conversations(docs, budget=64, history=12)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert {c: tuple(r[1:5]) for c, r in got.items()} == expected

    for r in windows.where("conv_id < 60").collect():
        turns = list(chat.read_turns(r.text))
        assert (turns[0].role == "system") == (r.conv_id % 3 > 0)
        repeated = [t for t in turns if t.end < r.new_from and t.role != "system"]
        assert sum(len(t.text.split()) + 1 for t in repeated) <= 12
        assert all(s.start >= r.new_from for s in r.loss)


def test_windows_keep_the_budget_in_tokens(spark):
    rng = random.Random(5)
    pieces = ["extraordinarily ", "w1x2y3 ", "\u4e2d\u6587", "hello "]
    text = lambda: "".join(rng.choices(pieces, k=rng.choice([3, 20, 60, 90])))
    roles = ["system", *["user", "assistant"] * 40]
    rows = [(c, i, role, text() if i else "Be brief.", None) for c in range(8) for i, role in enumerate(roles)]
    tokenizer = bpe.tokenizer_of(bpe.vocabulary())
    windows = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), budget=512, history=64).collect()
    assert max(len(list(chat.read_turns(r.text))) for r in windows) > 4
    for r in windows:
        n_tokens = len(tokenizer.encode(r.text, add_special_tokens=False).ids)
        assert n_tokens <= 512 or len(list(chat.read_turns(r.text))) == 2


def test_empty_table(spark):
    windows = chat.format_conversations(spark.createDataFrame([], SCHEMA))
    assert windows.count() == 0 and chat.conversation_digests(windows).count() == 0
