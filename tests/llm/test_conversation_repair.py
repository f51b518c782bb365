"""The cheapest repairs against a plain shortest-path search over whole conversations."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from airgrain.llm.conversation_repair import AT_END, costs_before, repair_conversations, summarize_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(messages):
    """The summary of one conversation given as (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in messages), key=lambda m: (m[0] is not None, m[0] or 0, m[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        duplicate = (role, text) in seen
        faults.append("blank" if not said else "duplicate" if duplicate else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, left = heapq.heappop(paths)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        to = FOLLOWING[last]
        steps = [(3, "I", i, to, (NAMES[to], ""))]
        if i < len(rows):
            role, text = rows[i][1:]
            steps.append((4, "D", i + 1, last, None))
            if faults[i] in (None, "truncated"):
                more = 3 if faults[i] else 0
                steps.append((3 + more, "R", i + 1, to, (NAMES[to], text)))
                if role[:1] == to or (role[:1] == "s" and not last):
                    steps.append((more, "K", i + 1, role[:1], (role, text)))
        for more, letter, at, state, message in steps:
            heapq.heappush(paths, (cost + more, audit + letter, at, state, left + ((message,) if message else ())))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest()
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest


def summaries(df, **options):
    found = summarize_repairs(repair_conversations(df, **options)).collect()
    return {r.conv_id: tuple(r)[1:] for r in found}


def invented(rng, n, roles, texts):
    """Messages made up for the test."""
    return [(rng.choice([None, *range(3 * n)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


def test_short_conversations_equal_the_plain_search(spark):
    rng = random.Random(1)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "no", " \n", "", None, "Why?", "é!", "So.\t"]
    talks = {i: invented(rng, rng.randint(1, 9), roles, texts) for i in [None, *range(150)]}
    rows = [(i, *m) for i, messages in talks.items() for m in messages]
    rng.shuffle(rows)
    found = summaries(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found == {i: plain_repair(messages) for i, messages in talks.items()}


@pytest.mark.parametrize("roles", [["user", "assistant"], ["system", "tool"], ["user"]])
def test_conversations_in_many_parts_equal_the_plain_search(spark, roles):
    rng = random.Random(2)
    texts = [f"{i}{end}" for i in range(80) for end in (".", "", "?")] + [" "]
    talks = {1: invented(rng, 150, roles, texts), 2: invented(rng, 3, roles, texts), 3: invented(rng, 90, roles, [" ", "", "a"])}
    rows = [(i, *m) for i, messages in talks.items() for m in messages]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    repaired = repair_conversations(df, part_rows=9)
    assert repaired.where("conv_id = 1 AND NOT is_whole").count() > 10
    assert summaries(df, part_rows=9) == {i: plain_repair(messages) for i, messages in talks.items()}


def test_message_repeated_very_often(spark):
    rows = [(5, 0, "user", "Hello.")] * 20_000 + [(5, 1, "assistant", "Hi."), (6, 1, "user", "Hello.")]
    found = summaries(spark.createDataFrame(rows, SCHEMA).repartition(4))
    kept = hashlib.sha256(b"user:Hello.\nassistant:Hi.").hexdigest()
    assert found[5] == (0, 0, 19_999, 0, 19_999, 4 * 19_999, "K" + "D" * 19_999 + "K", kept)
    assert found[6][-2] == "KI"


def test_repaired_messages_and_other_columns(spark):
    rows = [(1, 0, "user", "Hi.", 7), (1, 2, "user", "There", 8), (1, 3, "assistant", "", 9)]
    df = spark.createDataFrame(rows, SCHEMA + ", messages int")
    (part,) = repair_conversations(df).collect()
    assert [(m.edit, m.role, m.text, m.fault) for m in part.messages] == [
        ("K", "user", "Hi.", None), ("R", "assistant", "There", "truncated"), ("D", "assistant", "", "blank")
    ]
    assert (part.gaps, part.illegal, part.cost) == (1, 1, 10)


def test_empty_table(spark):
    assert summaries(spark.createDataFrame([], SCHEMA)) == {}


def test_search_stops_where_costs_meet():
    kinds = bytes([1, 2] * 50)
    other = (0, 5, 3, 3)
    assert costs_before(kinds, other, (AT_END, costs_before(kinds, AT_END))) == costs_before(kinds, other)
