"""Repair of damaged conversations by aligning their turns with the roles that a conversation must have.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. The turns are aligned with such strings of every feasible length by edit distance:
keeping, renaming, deleting and inserting turns cost 0, 1, 2 and 5, and keeping a text that breaks
off costs 5 more. All lengths share one table, since alternating strings share their ends. The cost
of an obvious repair bounds how far an alignment can stray from the diagonal, so only that band of
the table is filled. Of repairs that cost the same, the one whose edits sort first is taken.

Long conversations are aligned in blocks of turns from the last to the first, each given the least
cost of what follows for every role that may be due next. So the work grows with the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegraph.sources.store import materialize

RENAME, DELETE, INSERT, BROKEN = 1, 2, 5, 5
BLOCK = 64
NEVER = 1 << 60
ROLES = {"u": "user", "a": "assistant"}
OTHER = {"u": "a", "a": "u"}
ORDER = ("turn", "role", "digest", "again")
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

# What may come next in a sound conversation: "" nothing came yet, "u" a user or the end, "a" an
# assistant, "U" a user, after the system turn. The cost and edits of ending there:
ENDS = {"": (0, ""), "u": (0, ""), "a": (INSERT, "I"), "U": (2 * INSERT, "II")}


def stay(turn: str, letter: str) -> int:
    """Cost of leaving a turn in place of the role that starts with ``letter``.

    A turn is the initial of its role, as a capital if its text breaks off, or ``x`` if it has to go.
    """
    return (turn.lower() != letter) * RENAME + turn.isupper() * BROKEN


def table(turns: str, last: str, most: int) -> list[dict[int, int]]:
    """Least cost of making the turns from i on into the last k letters of an alternating string that ends with ``last``.

    Only cells from which ``most`` can suffice are filled. Inserted turns precede a turn of the block.
    """
    costs: list[dict[int, int]] = [{}] * len(turns) + [{0: 0}]
    for i in range(len(turns) - 1, -1, -1):
        below, row, left = costs[i + 1], {}, len(turns) - i
        for k in range(max(0, left - most // DELETE), left + most // INSERT + 1):
            cost = DELETE + below.get(k, NEVER)
            if k:
                cost = min(cost, INSERT + row.get(k - 1, NEVER))
                if turns[i] != "x":
                    cost = min(cost, stay(turns[i], last if k % 2 else OTHER[last]) + below.get(k - 1, NEVER))
            row[k] = cost
        costs[i] = row
    return costs


def edits(turns: str, last: str, costs: list[dict[int, int]], i: int, k: int) -> str:
    """The cheapest edits from cell (i, k) on that sort first."""
    out = ""
    while i < len(turns):
        cost = costs[i][k]
        if cost == DELETE + costs[i + 1].get(k, NEVER):
            out, i = out + "D", i + 1
        elif k and cost == INSERT + costs[i].get(k - 1, NEVER):
            out, k = out + "I", k - 1
        else:
            out += "K" if turns[i].lower() == (last if k % 2 else OTHER[last]) else "R"
            i, k = i + 1, k - 1
    return out


def obvious(turns: str, due: str, rest: dict[str, int]) -> int:
    """Cost of a plain repair: all usable turns stay, under the roles that are due, or all turns go."""
    letter, cost, state = due.lower() or "u", 0, due
    for turn in turns:
        if turn == "x":
            cost += DELETE
        else:
            cost, letter = cost + stay(turn, letter), OTHER[letter]
            state = letter
    return min(cost + rest[state], DELETE * len(turns) + rest[due])


def align(turns: str, rest: dict[str, int], dues: list[str]) -> dict[str, tuple[int, str, str]]:
    """For each state before a block: the least cost from there to the end, the block's edits, and the state after it."""
    most = max(obvious(turns, due, rest) for due in dues) - min(rest.values())
    tables = {last: table(turns, last, most) for last in "ua"}
    out = {}
    for due in dues:
        # (cost, edits so far, table, row, letters to come, state after the block)
        found = [(DELETE * len(turns) + rest[due], "D" * len(turns), "a", len(turns), 0, due)]
        starts = [(0, "", 0, due.lower() or "u")]
        if not due:
            starts += [(DELETE * i + stay(t, "s"), "D" * i + "K", i + 1, "u") for i, t in enumerate(turns) if t in "sS"]
        for cost, done, i, letter in starts:
            if i:
                gone = len(turns) - i
                found.append((cost + DELETE * gone + rest["U"], done + "D" * gone, "a", len(turns), 0, "U"))
            for last, costs in tables.items():
                found += [(cost + c + rest[OTHER[last]], done, last, i, k, OTHER[last]) for k, c in costs[i].items()
                          if k and (last if k % 2 else OTHER[last]) == letter]
        least = min(f[0] for f in found)
        out[due] = min((least, done + edits(turns, last, tables[last], i, k), after)
                       for cost, done, last, i, k, after in found if cost == least)
    return out


def repair(turns: str) -> tuple[int, str]:
    """Least cost and edits that make the turns a sound conversation."""
    rest, chosen = {due: cost for due, (cost, _) in ENDS.items()}, []
    for start in range((len(turns) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        chosen.append(align(turns[start:start + BLOCK], rest, list(ENDS) if start else [""]))
        rest = {due: best[0] for due, best in chosen[-1].items()}
    state, audit = "", []
    for best in reversed(chosen):
        _, done, state = best[state]
        audit.append(done)
    return rest[""], "".join(audit) + ENDS[state][1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, cost and edits of each conversation, from its rows in order: conv_id, turn, initial, fault.

    The row without a fault names the conversation only.
    """
    names = [f.split()[0] for f in REPORT.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()]

    def batch(out):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*out)] or [()] * 8, types)], names)

    out = []
    for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
        faults, turns, illegal, low, high, distinct, before = {"b": 0, "d": 0, "t": 0, "-": 0}, [], 0, None, None, 0, None
        for _, turn, initial, fault in rows:
            if fault is None:
                continue
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
            faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            usable = initial if initial in ("s", "u", "a") else "o"
            turns.append("x" if fault in "bd" else usable.upper() if fault == "t" else usable)
        cost, audit = repair("".join(turns))
        gaps = high - low + 1 - distinct if distinct else 0
        out.append((conv, gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit))
        if len(out) == 5000:
            yield batch(out)
            out = []
    yield batch(out)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each repaired conversation, from its edits and then its rows in order: conv_id, audit, role, text."""
    out = []
    for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
        audit, at, letter, digest, started = next(rows)[1], 0, "u", hashlib.sha256(), False

        def add(role, text):
            nonlocal started
            digest.update(f"{chr(10) * started}{role}:{text}".encode())
            started = True

        def insert():
            nonlocal at, letter
            while audit[at:at + 1] == "I":
                add(ROLES[letter], "")
                at, letter = at + 1, OTHER[letter]

        for _, _, role, text in rows:
            insert()
            if audit[at] == "R":
                add(ROLES[letter], text)
                letter = OTHER[letter]
            elif audit[at] == "K":
                add(role, text)
                letter = OTHER.get(role[0], "u")
            at += 1
        insert()
        out.append((conv, digest.hexdigest()))
        if len(out) == 5000:
            yield pa.RecordBatch.from_pylist([dict(conv_id=c, repaired_sha256=h) for c, h in out], HASHED)
            out = []
    yield pa.RecordBatch.from_pylist([dict(conv_id=c, repaired_sha256=h) for c, h in out], HASHED)


HASHED = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``digest`` of the text and their first ``fault``: b (no word), d (role and text came before), t (breaks off), or -."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", "role", text.alias("text"), F.sha2(text, 256).alias("digest"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("again"), "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-"))
    return rows.withColumn("again", again).withColumn("fault", fault)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of turns (``conv_id``, ``turn``, ``role``, ``text``), and of ``conversations`` if given.

    Counts missing turn numbers (``gaps``), faulty turns by their first fault (``blank``,
    ``duplicate``, ``truncated``) and neighbours whose roles can't follow each other (``illegal``);
    gives ``cost`` and ``audit`` of the cheapest repair, one letter an edit, and the hash of the
    repaired conversation. Turns are ordered by number, nulls first, then role and the text's hash.
    Null texts are blank; a null role fits nowhere; turns with a null conv_id form one conversation.
    A conversation is read as a stream, so only its edits have to fit into memory.
    """
    judged = materialize(judged_turns(turns), "conversations-judged")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.unionByName(conversations.select("conv_id"))).distinct()
    none = F.lit(None).cast("string")
    head = [F.lit(True).alias("head"), F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("digest"), F.lit(False).alias("again")]
    order = [F.col("conv_id"), F.col("head").desc(), *ORDER]
    named = ids.select("conv_id", *head, none.alias("initial"), none.alias("fault"))
    rows = named.unionByName(judged.select("conv_id", F.lit(False).alias("head"), *ORDER, initial.alias("initial"), "fault"))
    reports = materialize(rows.repartition("conv_id").sortWithinPartitions(*order)
                          .select("conv_id", "turn", "initial", "fault").mapInArrow(_reports, REPORT), "conversations-reports")
    heads = reports.select("conv_id", *head, "audit", none.alias("text"))
    texts = heads.unionByName(judged.select("conv_id", F.lit(False).alias("head"), *ORDER, none.alias("audit"), "text"))
    hashes = (texts.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")
              .mapInArrow(_hashes, "conv_id long, repaired_sha256 string"))
    same = F.col("conv_id").eqNullSafe(F.col("_id"))
    return reports.join(hashes.withColumnRenamed("conv_id", "_id"), same).drop("_id")
