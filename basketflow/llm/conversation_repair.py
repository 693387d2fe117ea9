"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.
Every turn can be kept, given another role or deleted, and empty turns can be inserted; turns
without text and repeated turns must go. The audit of a repair has one letter for each edit in
order: ``D`` delete, ``I`` insert, ``K`` keep, ``R`` rerole.

First a dynamic program finds, from the last turn back, what the rest of a conversation costs after
each role. Its optimal edits lead from node to node. The nodes of many conversations are then
ranked together by their least audit of length 1, 2, 4, 8 and so on: the rank of twice the length
follows from the node's own rank and that of the node where its pointer of this length ends. Each
edit letter leads to one next node, so the first ranks select the least path; the last ones tell
which conversations share an audit, and every different audit is read only once, through doubled
pointers again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from basketflow.session import new_work_dir

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
LETTERS = "DIKR"
#: What a repaired conversation ends with so far: nothing, a system, a user or an assistant turn; and what may come next.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60


def examined_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation (from 1), their first ``fault`` and whether they are ``illegal`` after the turn before.

    Turns are ordered by ``turn`` (nulls first), then role and text. Null roles and texts count as
    empty. Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    plain = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    return plain.withColumn("copy", F.row_number().over(copies)).select(
        "conv_id", "turn", "role", "text", F.row_number().over(order).alias("place"), fault.alias("fault"),
        F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def optimal_edits(roles: list[str], faults: list[str | None]) -> tuple[int, list[int], list[int]]:
    """The cost of the cheapest repair, and for each node its least optimal letter and the node that this leads to.

    Node ``4 * i + r`` stands before turn ``i`` with a repaired conversation that ends with ``r``. Letters count
    from 1 in alphabetical order; 0 marks the ends.
    """
    last = 4 * len(roles)
    letter, ahead = [0] * (last + 4), [*range(last + 4)]
    here = [0, NEVER, NEVER, 0]
    for i in range(len(roles), -1, -1):
        row = 4 * i
        if i < len(roles):
            below, fault, role = here, faults[i], roles[i][:1]
            more = TRUNCATED if fault == "truncated" else 0
            stays = fault in (None, "truncated")
            here = [DELETE + c for c in below]
            options = []
            for r, next_ in enumerate(FOLLOWS):
                own = next_ if role == "ua"[next_ - USER] else SYSTEM if role == "s" and r == NOTHING else None
                keep = KEEP + more + below[own] if stays and own is not None else NEVER
                rerole = REROLE + more + below[next_] if stays else NEVER
                options.append((here[r], keep, rerole, own, next_))
                here[r] = min(here[r], keep, rerole)
        without = here
        user, assistant = min(without[USER], INSERT + without[ASSISTANT]), min(without[ASSISTANT], INSERT + without[USER])
        here = [min(without[NOTHING], INSERT + user), min(without[SYSTEM], INSERT + user), user, assistant]
        for r, next_ in enumerate(FOLLOWS):
            if i < len(roles) and options[r][0] == here[r]:
                letter[row + r], ahead[row + r] = 1, row + 4 + r
            elif here[r] == INSERT + here[next_]:
                letter[row + r], ahead[row + r] = 2, row + next_
            elif i < len(roles) and options[r][1] == here[r]:
                letter[row + r], ahead[row + r] = 3, row + 4 + options[r][3]
            elif i < len(roles):
                letter[row + r], ahead[row + r] = 4, row + 4 + next_
    return here[NOTHING], letter, ahead


def least_audits(letter: np.ndarray, ahead: np.ndarray, starts: np.ndarray) -> list[str]:
    """The audit that begins at each of the nodes ``starts``."""
    rank, jump = letter.astype(np.int64), ahead
    while letter[jump[starts]].any():
        _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
        jump = jump[jump]
    _, first, which = np.unique(rank[starts], return_index=True, return_inverse=True)
    node, step, jump, length = starts[first], np.zeros(len(first), np.int64), ahead, 1
    path = np.arange(len(first))
    while letter[jump[node]].any():
        node, step, path = np.r_[node, jump[node]], np.r_[step, step + length], np.r_[path, path]
        some = letter[node] > 0
        node, step, path = node[some], step[some], path[some]
        jump, length = jump[jump], 2 * length
    order = np.lexsort((step, path))
    text = np.frombuffer(b" " + LETTERS.encode(), np.uint8)[letter[node[order]]].tobytes().decode()
    ends = np.searchsorted(path[order], np.arange(len(first)), "right").tolist()
    audits = [text[a:b].strip() for a, b in zip([0, *ends], ends)]
    return [audits[w] for w in which.tolist()]


def whole_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, cut only between conversations (``place`` 1 begins one)."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        begins = np.flatnonzero(batch["place"].to_numpy() == 1)
        if len(begins):
            if held or begins[-1]:
                yield pd.concat([*held, batch.iloc[:begins[-1]]])
            held = []
        held.append(batch.iloc[begins[-1]:] if len(begins) else batch)
    if held:
        yield pd.concat(held)


def plan_repairs(examined: DataFrame) -> DataFrame:
    """``conv_id``, ``cost`` and ``audit`` of the cheapest repair of each conversation, of several the least audit.

    A task holds a few bytes for each turn of a conversation, never its texts.
    """

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_conversations(batches):
            begins = np.flatnonzero(part["place"].to_numpy() == 1).tolist()
            roles, faults = part["role"].tolist(), part["fault"].tolist()
            costs, letters, aheads, starts, size = [], [], [], [], 0
            for a, b in zip(begins, [*begins[1:], len(part)]):
                cost, letter, ahead = optimal_edits(roles[a:b], faults[a:b])
                costs.append(cost)
                starts.append(size)
                letters.append(np.array(letter))
                aheads.append(np.array(ahead) + size)
                size += len(letter)
            yield pd.DataFrame({
                "conv_id": part["conv_id"].to_numpy()[begins], "cost": costs,
                "audit": least_audits(np.concatenate(letters), np.concatenate(aheads), np.array(starts)),
            })

    light = examined.select("conv_id", "place", F.substring("role", 1, 1).alias("role"), "fault")
    return light.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(plan, "conv_id long, cost long, audit string")


def repaired_turns(examined: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repair, as ``(conv_id, turn, role, text, edit)`` with new turn numbers from 0.

    Each conversation lies in one partition in its order. Its audit travels ahead of its turns, which
    stream past it, so a very long conversation needs no more memory than its audit.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, role_before, turn = "", 0, NOTHING, 0

        def inserted(conv_id: int) -> Iterator[tuple]:
            nonlocal at, role_before, turn
            while audit[at:at + 1] == "I":
                role_before = FOLLOWS[role_before]
                yield conv_id, turn, ROLE_NAMES[role_before], "", "I"
                at, turn = at + 1, turn + 1

        for batch in batches:
            out: list[tuple] = []
            for conv_id, place, role, text in zip(batch["conv_id"].tolist(), batch["place"].tolist(), batch["role"], batch["text"]):
                if place == 0:
                    audit, at, role_before, turn = text, 0, NOTHING, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        role_before = SYSTEM if edit == "K" and role_before == NOTHING and role[:1] == "s" else FOLLOWS[role_before]
                        out.append((conv_id, turn, role if edit == "K" else ROLE_NAMES[role_before], text, edit))
                        turn += 1
                out += inserted(conv_id)
            yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "text", "edit"])

    heads = plans.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = heads.unionByName(examined.select("conv_id", "place", "role", "text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(apply, "conv_id long, turn long, role string, text string, edit string")


def turn_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`repaired_turns`, written as ``role:text`` lines."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, hasher = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                if conv_id != current:
                    if current is not None:
                        done.append((current, hasher.hexdigest()))
                    current, hasher = conv_id, hashlib.sha256()
                else:
                    hasher.update(b"\n")
                hasher.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if current is not None:
            yield pd.DataFrame({"conv_id": [current], "repaired_sha256": [hasher.hexdigest()]})

    return repaired.mapInPandas(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns for each ``conv_id`` of ``conversations``.

    ``gaps`` counts turn numbers that are missing between the first and the last. Conversations
    without turns have zeros, an empty audit and the digest of an empty text. Repeated ids give one row.
    """
    spark = turns.sparkSession
    path = new_work_dir(spark, "conversation-repair")
    examined_turns(turns).write.parquet(f"{path}/turns")
    examined = spark.read.parquet(f"{path}/turns")
    plan_repairs(examined).write.parquet(f"{path}/plans")
    plans = spark.read.parquet(f"{path}/plans")
    counts = examined.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))
    digests = turn_digests(repaired_turns(examined, plans))
    found = conversations.select(F.col("conv_id").cast("long")).distinct().join(counts, "conv_id", "left").join(plans, "conv_id", "left").join(digests, "conv_id", "left")
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
