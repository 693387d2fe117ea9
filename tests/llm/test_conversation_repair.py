"""Cheapest conversation repairs against a search over all edit sequences."""

from __future__ import annotations

import hashlib
import heapq
import random

from basketflow.llm.conversation_repair import examined_turns, plan_repairs, repair_report, repaired_turns

NAMES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """Report of one conversation by a best-first search; ``rows`` are (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, before, out = heapq.heappop(heap)
        if i == len(rows) and before in ("", "a"):
            break
        if (i, before) in done:
            continue
        done.add((i, before))
        after = "a" if before == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, after, (*out, f"{NAMES[after]}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, before, out))
            if faults[i] in ("", "truncated"):
                more = faults[i] == "truncated"
                if role[:1] == after or (role[:1] == "s" and not before):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[:1], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (cost + 2 + more, audit + "R", i + 1, after, (*out, f"{NAMES[after]}:{text}")))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_random_conversations_equal_search(spark):
    rng = random.Random(9)
    # Made-up turns, many of them faulty; nulls count as empty.
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice([None, " \n", "Yes.", "no", "Why? ", f"{rng.random()}!", f"{rng.random()}."]), "extra")
            for c in range(150) for _ in range(rng.randrange(12))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    everyone = spark.createDataFrame([(c,) for c in range(151)], "conv_id long")
    want = {}
    for c in range(151):
        own = [(t, r or "", x or "") for i, t, r, x, _ in rows if i == c]
        want[c] = cheapest(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])))
    assert {r[0]: tuple(r)[1:] for r in repair_report(turns, everyone).collect()} == want


def test_a_long_conversation_spans_many_batches(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(25_000)] + [(2, 0, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examined = examined_turns(turns)
    plans = plan_repairs(examined)
    audits = {r["conv_id"]: r for r in plans.collect()}
    assert audits[2]["audit"] == "KI" and audits[2]["cost"] == 2
    assert len(audits[1]["audit"].replace("I", "")) == 25_000
    fixed = repaired_turns(examined, plans).where("conv_id = 1").orderBy("turn").collect()
    assert [r["turn"] for r in fixed] == [*range(len(fixed))]
    assert {r["role"] for r in fixed[::2]} == {"user"} and {r["role"] for r in fixed[1::2]} == {"assistant"}


def test_no_turns_at_all(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(turns, turns).count() == 0
    row = repair_report(turns, spark.createDataFrame([(5,), (5,)], "conv_id long")).collect()
    assert [tuple(r) for r in row] == [(5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
