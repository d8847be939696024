"""Conversation repair and the prefix trie against plain Python, on conversations made up here."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from yardline.llm import conversation_repair, conversation_trie
from yardline.llm.corpus import digest_runs

# Extra columns carry names the operators use themselves.
SCHEMA = "conv_id long, turn long, role string, text string, position int, depth int, size string"


def conversations(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)


def every_edit(turns: str, last: str = "", inserts: int = 0):
    """Cost and letters of every way to edit a conversation into the grammar."""
    if inserts < 3:
        role = "a" if last == "u" else "u"
        for cost, edits in every_edit(turns, role, inserts + 1):
            yield cost + 2, "I" + edits
    if not turns:
        if last != "u" and last != "s":
            yield 0, ""
        return
    turn, rest = turns[0], turns[1:]
    for cost, edits in every_edit(rest, last):
        yield cost + 3, "D" + edits
    if turn == "x":
        return
    extra = 1 if turn.isupper() else 0
    own = turn.lower()
    wanted = "a" if last == "u" else "u"
    if own == wanted or own == "s" and not last:
        for cost, edits in every_edit(rest, own):
            yield cost + extra, "K" + edits
    for cost, edits in every_edit(rest, wanted):
        yield cost + extra + 2, "R" + edits


def test_edits_equal_every_way_of_editing():
    for length in range(4):
        for turns in itertools.product("suaxUo", repeat=length):
            assert conversation_repair.cheapest_edits("".join(turns)) == min(every_edit("".join(turns))), turns


def test_blocks_give_the_edits_of_the_whole(monkeypatch):
    rng = random.Random(3)
    shapes = ["".join(rng.choices("uuuaaasxUAo", k=30)) for _ in range(40)]
    whole = [conversation_repair.cheapest_edits(s) for s in shapes]
    conversation_repair._best_edits.cache_clear()
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 7)
    assert [conversation_repair.cheapest_edits(s) for s in shapes] == whole


@pytest.fixture(scope="module")
def odd_turns():
    """Invented chat turns: repeated, blank, cut off, without numbers, roles or texts, and one long conversation."""
    rng = random.Random(8)
    texts = ["Hello there.", "Why?", "cut off", " ", "", None, "Done! ", "x" * 50_000 + "."]
    rows = [(c, None if rng.random() < .05 else t, rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
             rng.choice(texts)) for c in range(60) for t in range(rng.randrange(7))]
    rows += [(77, t, "ua"[t % 2].replace("u", "user").replace("a", "assistant") if t % 9 else "system", f"line {t}.")
             for t in range(300)]
    return rows + rows[:20] + [(None, 1, "user", "Nobody's.")]


def by_conversation(rows):
    held = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            held[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(t if has else None, r, x) for has, t, r, x in sorted(turns)] for c, turns in held.items()}


def test_repair_matches_plain_python(spark, odd_turns):
    audits, repaired = conversation_repair.audit_and_repair(conversations(spark, odd_turns))
    audits = {r.conv_id: r for r in audits.collect()}
    lines = defaultdict(list)
    for r in repaired.collect():
        lines[r.conv_id].append((r.step, r.role, r.text))
    wanted = by_conversation(odd_turns)
    assert set(audits) == set(wanted)
    for conv_id, turns in wanted.items():
        shape, seen, faults = "", set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for _, role, text in turns:
            body = text.strip(" \t\n\x0b\f\r")
            fault = ("blank" if not body else "duplicate" if (role, text) in seen
                     else "truncated" if body[-1] not in ".!?" else None)
            seen.add((role, text))
            initial = role[:1] if role[:1] in tuple("sua") else "o"
            shape += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            if fault:
                faults[fault] += 1
        row = audits[conv_id]
        assert (row.cost, row.audit) == conversation_repair.cheapest_edits(shape)
        assert {k: row[k] for k in faults} == faults
        numbers = [t for t, _, _ in turns if t is not None]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        roles = [r[:1] for _, r, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
        out, left = [], iter(turns)
        for edit in row.audit:
            _, role, text = next(left) if edit != "I" else (None, None, "")
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if out and out[-1][0] == "user" else "user"
            out.append((role, text))
        assert [(r, t) for _, r, t in sorted(lines[conv_id])] == out
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out))


def test_empty_tables(spark):
    none = conversations(spark, [])
    audits, repaired = conversation_repair.audit_and_repair(none)
    assert audits.count() == repaired.count() == 0
    assert conversation_trie.prefix_trie(none, none.select("conv_id")).count() == 0


def plain_trie(rows, members):
    held = by_conversation(rows)
    nodes = defaultdict(list)
    for c in members:
        turns = tuple((r, x) for _, r, x in held.get(c, []))
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]].append((c, len(turns) == depth))
    children = defaultdict(list)
    for path in nodes:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) if children[path] else 1
        own = (len(nodes[path]) - 1) * len(path[-1][1]) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    return {(min(m)[0], len(p), min(nodes[p[:-1]])[0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c, end in sorted(m) if end).encode()).hexdigest())
            for p, m in nodes.items()}


@pytest.mark.parametrize("most_rows", [5, 40, 50_000])
def test_trie_matches_plain_python(spark, most_rows):
    rng = random.Random(most_rows)
    # Invented conversations of few different turns, so that many begin alike; one is very common.
    rows = [(c, t, "ua"[t % 2], rng.choice(["yes", "no", None])) for c in range(60) for t in range(rng.randrange(6))]
    rows += [(c, t, "u", "same") for c in range(100, 140) for t in range(3)]
    rows += [(200, t, "u", str(t)) for t in range(60)] + [(201, t, "u", str(t)) for t in range(45)]
    rows += rows[:3] + [(None, 1, "u", "Nobody's.")]
    members = [*range(62), *range(100, 140), 200, 201]
    ids = spark.createDataFrame([(m,) for m in [*members, 5, None]], "conv_id long")
    got = conversation_trie.prefix_trie(conversations(spark, rows), ids, most_rows).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_trie(rows, members)


def test_digests_cross_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = spark.range(20, numPartitions=1).selectExpr("id div 7 k", "cast(id as string) v")
        got = {r.k: r.sha256 for r in digest_runs(rows, ["k"], "v", ",").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {k: hashlib.sha256(",".join(str(i) for i in range(20) if i // 7 == k).encode()).hexdigest() for k in range(3)}
