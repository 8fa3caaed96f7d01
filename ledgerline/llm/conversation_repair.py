"""Repairing the structure of conversations with the fewest costly edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns that are blank or repeat an earlier one must go. The cheapest edits
come from a dynamic program over four states (nothing yet, after a system, a user or an
assistant turn). What a turn does to the costs depends only on its role and fault, so equal
consecutive turns form a run, and a run of any length is applied through cached binary
powers of its min-plus matrix. The choices are then unrolled turn by turn for the audit.

A conversation may be longer than one task should hold. Turns are sorted over all tasks, and
each task's share of a conversation is a segment with a matrix of its own. Only these small
matrices meet, to tell every segment in which state it starts and what follows it costs.
"""

from __future__ import annotations

import functools
import hashlib
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import partitions, stored

INSERT, DELETE, REROLE, CUT_SHORT = 3, 4, 3, 3  # costs; keeping a turn is free
NEVER = 1 << 60
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the role that may follow each state
FINISH = (0, 2 * INSERT, INSERT, 0)  # what it costs to end soundly in each state
ROLES = {"u": "user", "a": "assistant"}

# A turn's symbol is a letter: its role (system, user, assistant, other) times its fault.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
SYMBOLS = "abcdefghijklmnop"

NUMBERS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
PLACES = [("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("role", pa.string())]
NO_SPACE = r"[^\x20\x09-\x0D]"


class Repair(NamedTuple):
    """A report with one row per conversation, and the turns of the repaired conversations."""

    report: DataFrame  # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    turns: DataFrame  # conv_id, place, step, edit, role, text


def _times(a: tuple, b: tuple) -> tuple:
    """The min-plus product of two 4 by 4 matrices, given as rows."""
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


def _before(matrix: tuple, after: tuple) -> tuple:
    """Costs before a step from those after it."""
    return tuple(min(x + y for x, y in zip(row, after)) for row in matrix)


def _kept_as(state: int, role: int) -> int | None:
    """The state after keeping a turn of this role, or None where it may not stand."""
    if role == 0:
        return SYSTEM if state == START else None
    return role + 1 if role < 3 and NEXT[state] == role + 1 else None


@functools.lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> tuple:
    """The matrix of 2**exponent turns with this symbol, insertions before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _times(half, half)
    role, fault = divmod(SYMBOLS.index(symbol), 4)
    step = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        step[state][state] = DELETE
        if fault in (SOUND, TRUNCATED):
            stays = CUT_SHORT * (fault == TRUNCATED)
            step[state][NEXT[state]] = min(step[state][NEXT[state]], REROLE + stays)
            kept = _kept_as(state, role)
            if kept is not None:
                step[state][kept] = stays
    inserts = [[0 if a == b else NEVER for b in range(4)] for a in range(4)]
    for state in range(4):
        inserts[state][NEXT[state]] = INSERT
        inserts[state][NEXT[NEXT[state]]] = min(inserts[state][NEXT[NEXT[state]]], 2 * INSERT)
    return _times(tuple(map(tuple, inserts)), tuple(map(tuple, step)))


def runs(symbols: str) -> list[tuple[str, int]]:
    """Equal consecutive symbols with their count."""
    return [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]


def run_matrix(symbol: str, length: int) -> tuple:
    """The matrix of a whole run, from the binary digits of its length."""
    parts = [power(symbol, k) for k in range(length.bit_length()) if length >> k & 1]
    return functools.reduce(_times, parts)


@functools.lru_cache(maxsize=100_000)
def segment_facts(symbols: str) -> tuple:
    """(matrix as 16 numbers, counts of truncated, blank and duplicate turns, illegal neighbours)."""
    found, counts, illegal, last = None, [0] * 4, 0, None
    for symbol, length in runs(symbols):
        matrix = run_matrix(symbol, length)
        found = matrix if found is None else _times(found, matrix)
        role, fault = divmod(SYMBOLS.index(symbol), 4)
        counts[fault] += length
        illegal += length - 1 + (last is not None and not follows(last, role))
        last = role
    return [x for row in found for x in row], *counts[1:], illegal


def follows(first: int, second: int) -> bool:
    """Whether a role may stand right after another: user after system, user and assistant in turn."""
    return (first, second) in ((0, 1), (1, 2), (2, 1))


@functools.lru_cache(maxsize=100_000)
def unroll(symbols: str, state: int, after: tuple, last: bool) -> tuple[str, str, int]:
    """The edits of a segment, the role each one gives (u, a, or - for none) and the final state.

    ``after`` holds the costs of what follows the segment; the last segment of a conversation
    also gets the insertions that close it. Among equally cheap edits the letter that sorts
    first is taken: Delete, Insert, Keep, Rerole.
    """
    spans = runs(symbols)
    ends = [after]
    for symbol, length in reversed(spans[1:]):
        ends.append(_before(run_matrix(symbol, length), ends[-1]))
    edits, roles = [], []
    for (symbol, length), end in zip(spans, reversed(ends)):
        role, fault = divmod(SYMBOLS.index(symbol), 4)
        costs = [end]
        for _ in range(length):
            costs.append(_before(power(symbol, 0), costs[-1]))
        stays = CUT_SHORT * (fault == TRUNCATED)
        while len(costs) > 1:
            left, then, next_role = costs[-1], costs[-2], NEXT[state]
            kept = _kept_as(state, role) if fault in (SOUND, TRUNCATED) else None
            if DELETE + then[state] == left[state]:
                edit = "D"
            elif INSERT + left[next_role] == left[state]:
                edit, state = "I", next_role
            elif kept is not None and stays + then[kept] == left[state]:
                edit, state = "K", kept
            else:
                edit, state = "R", next_role
            edits.append(edit)
            roles.append("-" if edit in "DK" else "ua"[state - USER])
            if edit != "I":
                costs.pop()
    while last and FINISH[state]:
        state = NEXT[state]
        edits.append("I")
        roles.append("ua"[state - USER])
    return "".join(edits), "".join(roles), state


def repair(spark: SparkSession, turns: DataFrame) -> Repair:
    """Find faults and the cheapest repair of every conversation in (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first; rows that share one follow in the order of role and
    text. Null roles and texts count as empty. Rows without a ``conv_id`` form one conversation.
    Only a role's first letter matters, and roles other than s, u and a must be replaced. Other
    columns are ignored. An empty table gives empty results.

    In the report, ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not
    follow each other, and each turn counts for its first fault only: blank, duplicate of an
    earlier turn, truncated (no final ``.``, ``!`` or ``?``). ``audit`` has one letter per edit.
    The repaired turns are ordered by ``place`` and ``step``; inserted ones have an empty text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    same = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.char_length(role), role, text)
    ends = F.regexp_extract(text, rf"({NO_SPACE})[\x20\x09-\x0D]*$", 1)
    fault = F.when(ends == "", BLANK).when(ends.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    kind = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for x in ("s", 0, "u", 1, "a", 2)]), F.substring(role, 1, 1)), F.lit(3))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(same).alias("same"), kind.alias("kind"), fault.alias("fault"))
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64), "same"]
    rows = rows.repartitionByRange(partitions(spark), *order).sortWithinPartitions(*order)
    # Places rise over all partitions, and follow each other without gaps inside one.
    rows = stored(spark, rows.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    repeated = rows.groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.drop("role", "text").join(stored(spark, repeated, "repeated-turns"), "same", "left")
    fault = F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("first")), DUPLICATE).otherwise(F.col("fault"))
    symbol = F.substring(F.lit(SYMBOLS), F.col("kind") * 4 + fault + 1, F.lit(1))
    listed = F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol"))))
    segments = marked.groupBy("conv_id", F.shiftright("place", 33).alias("part")).agg(
        F.min("place").alias("head"),
        F.array_join(F.transform(listed, lambda x: x["symbol"]), "").alias("symbols"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
    )
    segments = stored(spark, segments, "conversation-segments")

    @F.pandas_udf("matrix array<bigint>, truncated bigint, blank bigint, duplicate bigint, illegal bigint")
    def facts(symbols: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(segment_facts, symbols), columns=["matrix", "truncated", "blank", "duplicate", "illegal"])

    edges = [F.substring("symbols", 1, 1).alias("first"), F.substring("symbols", -1, 1).alias("last")]
    each = segments.select("conv_id", F.struct("head", "low", "high", "turns", *edges, facts("symbols").alias("facts")).alias("segment"))
    each = each.groupBy("conv_id").agg(F.array_sort(F.collect_list("segment")).alias("segments"))  # at most one per task
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    linked = each.mapInArrow(_link, f"{key}, {NUMBERS}, head bigint, is_first boolean, is_last boolean, after array<bigint>")

    @F.pandas_udf("edits array<string>, roles array<string>, states array<int>")
    def unrolled(symbols: pd.Series, first: pd.Series, last: pd.Series, after: pd.Series) -> pd.DataFrame:
        """The edits from every state in which the segment may start."""
        every = (
            list(zip(*(unroll(s, state, tuple(map(int, costs)), bool(z)) for state in ([START] if a else range(4)))))
            for s, a, z, costs in zip(symbols, first, last, after)
        )
        return pd.DataFrame(map(lambda x: list(map(list, x)), every), columns=["edits", "roles", "states"])

    ways = linked.join(segments.select("head", "symbols"), "head")
    ways = ways.withColumn("way", unrolled("symbols", "is_first", "is_last", "after"))
    names = [c.split()[0] for c in NUMBERS.split(", ")]
    ways = ways.groupBy("conv_id", *names).agg(F.array_sort(F.collect_list(F.struct("head", "way.*"))).alias("ways"))
    chosen = ways.mapInArrow(_choose, f"{key}, {NUMBERS}, audit string, segments array<struct<head: bigint, edits: string, roles: string>>")
    chosen = stored(spark, chosen, "conversation-edits")

    edits = chosen.select("conv_id", F.explode("segments").alias("segment")).select("conv_id", "segment.*")
    edits = edits.mapInArrow(_places, f"{key}, place bigint, step int, edit string, role string")
    kept = edits.where("edit in ('K', 'R')").join(rows.select("place", F.col("role").alias("own"), "text"), "place")
    kept = kept.select("conv_id", "place", "step", "edit", F.coalesce("role", "own").alias("role"), "text")
    repaired = kept.union(edits.where("edit = 'I'").withColumn("text", F.lit("")))
    return Repair(chosen.drop("segments"), repaired)


def _link(batches):
    """Join the segments of each conversation: its counts, and what follows each segment costs."""
    for batch in batches:
        out = []
        for conv_id, segments in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            facts = [s["facts"] for s in segments]
            after = [FINISH]
            for f in reversed(facts):
                m = f["matrix"]
                after.append(_before((m[:4], m[4:8], m[8:12], m[12:]), after[-1]))
            total = {k: sum(f[k] for f in facts) for k in ("blank", "duplicate", "truncated", "illegal")}
            total["cost"] = after.pop()[START]
            numbered = [s for s in segments if s["turns"]]
            total["gaps"] = numbered[-1]["high"] - numbered[0]["low"] + 1 - sum(s["turns"] for s in numbered) if numbered else 0
            for one, two in zip(segments, segments[1:]):
                total["illegal"] += not follows(SYMBOLS.index(one["last"]) // 4, SYMBOLS.index(two["first"]) // 4)
                total["gaps"] += one["high"] is not None and one["high"] == two["low"]  # counted in both
            for i, (segment, costs) in enumerate(zip(segments, reversed(after))):
                ends = {"is_first": i == 0, "is_last": i == len(segments) - 1}
                out.append({"conv_id": conv_id, **total, "head": segment["head"], **ends, "after": costs})
        yield _batch(out, batch, [*_fields(), ("head", pa.int64()), ("is_first", pa.bool_()), ("is_last", pa.bool_()), ("after", pa.list_(pa.int64()))])


def _choose(batches):
    """Follow the states from segment to segment and put the edits of a conversation together."""
    piece = pa.struct([("head", pa.int64()), ("edits", pa.string()), ("roles", pa.string())])
    for batch in batches:
        out = batch.to_pylist()
        for row in out:
            state, row["segments"] = START, []
            for way in row["ways"]:
                i = state if len(way["states"]) > 1 else 0
                state = way["states"][i]
                row["segments"].append({"head": way["head"], "edits": way["edits"][i], "roles": way["roles"][i]})
            row["audit"] = "".join(s["edits"] for s in row["segments"])
        yield _batch(out, batch, [*_fields(), ("audit", pa.string()), ("segments", pa.list_(piece))])


def _places(batches):
    """One row per edit, at the place of the turn that it concerns or stands before."""
    for batch in batches:
        for segment in batch.to_pylist():
            place, step, out = segment["head"], 0, []
            for edit, role in zip(segment["edits"], segment["roles"]):
                out.append({"conv_id": segment["conv_id"], "place": place, "step": step, "edit": edit, "role": ROLES.get(role)})
                place, step = (place, step + 1) if edit == "I" else (place + 1, 0)
                if len(out) == 10_000:
                    yield _batch(out, batch, PLACES)
                    out = []
            yield _batch(out, batch, PLACES)


def _fields() -> list:
    return [(c.split()[0], pa.int64()) for c in NUMBERS.split(", ")]


def _batch(rows: list[dict], source: pa.RecordBatch, fields: list) -> pa.RecordBatch:
    """Rows as Arrow data; conversation ids keep the type they came with."""
    return pa.RecordBatch.from_pylist(rows, pa.schema([source.schema.field("conv_id"), *fields]))


def digests(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """(conv_id, sha256): the hex digest of each conversation's ``role:text`` lines joined by newlines.

    Texts stream through the digest, so a task holds one batch of turns at a time.
    """

    def run(batches):
        now, digest = None, None
        for batch in batches:
            out = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv_id != now:
                    if digest is not None:
                        out.append({"conv_id": now, "sha256": digest.hexdigest()})
                    now, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            field = batch.schema.field("conv_id")
            yield pa.RecordBatch.from_pylist(out, pa.schema([field, ("sha256", pa.string())]))
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "sha256": digest.hexdigest()}], pa.schema([field, ("sha256", pa.string())]))

    lines = turns.repartition(partitions(spark), "conv_id").sortWithinPartitions("conv_id", "place", "step")
    lines = lines.select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
