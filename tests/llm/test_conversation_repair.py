"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from ledgerline.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, symbols string"
SPACE = " \t\n\v\f\r"


def may_follow(state: str, role: str) -> bool:
    return {"s": state == "", "u": state in ("", "s", "a"), "a": state == "u"}.get(role, False)


def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """(blank, duplicate, truncated, cost, audit, repaired lines) by shortest path."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(queue)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit, lines
        for role in ("user", "assistant"):
            if may_follow(state, role[0]):
                heapq.heappush(queue, (cost + 3, audit + "I", i, role[0], (*lines, f"{role}:")))
        if i < len(turns):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state, lines))
            role, text = turns[i]
            if faults[i] not in ("blank", "duplicate"):
                stays = cost + 3 * (faults[i] == "truncated")
                if may_follow(state, role[:1]):
                    heapq.heappush(queue, (stays, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if may_follow(state, new[0]):
                        heapq.heappush(queue, (stays + 3, audit + "R", i + 1, new[0], (*lines, f"{new}:{text}")))


def conversations() -> dict:
    rng, found = random.Random(7), {}
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Then", " ", "", "So?\n", "cut off,"]
    for conv in range(120):
        found[conv] = [(t + rng.randrange(2) * 40, rng.choice(roles), rng.choice(texts) + rng.choice(["", f" {t}."])) for t in range(rng.randrange(1, 9))]
    found[500] = [(t, "user", f"Same side {t}.") for t in range(700)]  # one long run over many tasks
    found[501] = [(t, rng.choice(roles[:3]), f"Turn {t % 90}" + rng.choice(".,")) for t in range(900)]
    found[None] = [(None, "assistant", "No number."), (3, "user", "Hello."), (3, "user", "Hello.")]
    return found


def test_repairs_are_the_cheapest(spark):
    found = conversations()
    rows = [(conv, turn, role, text, 1, "x") for conv, turns in found.items() for turn, role, text in turns]
    rows += [(700, 1, None, None, 1, "x")]
    random.Random(1).shuffle(rows)
    fixed = repair.repair(spark, spark.createDataFrame(rows, SCHEMA))
    report = {r["conv_id"]: r for r in fixed.report.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in repair.digests(spark, fixed.turns).collect()}
    assert set(report) == {*found, 700} and report[700]["audit"] == "D" and 700 not in digests
    for conv, turns in found.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        got, numbers = report[conv], [t[0] for t in turns if t[0] is not None]
        blank, duplicate, truncated, cost, audit, lines = cheapest([t[1:] for t in turns])
        assert (got["blank"], got["duplicate"], got["truncated"], got["cost"], got["audit"]) == (blank, duplicate, truncated, cost, audit), conv
        assert got["gaps"] == max(numbers) - min(numbers) + 1 - len(set(numbers))
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert got["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_a_long_conversation_is_split_into_segments(spark):
    turns = [(1, t, "user" if t % 2 else "assistant", f"{t}.", 1, "x") for t in range(4000)]
    fixed = repair.repair(spark, spark.createDataFrame(turns, SCHEMA))
    assert len({r["place"] >> 33 for r in fixed.turns.select("place").distinct().collect()}) > 1
    assert fixed.report.first()["audit"] == "I" + "K" * 4000 + "I"


def test_binary_powers_equal_single_steps():
    for symbol in repair.SYMBOLS:
        step = slow = repair.power(symbol, 0)
        for length in range(1, 20):
            assert repair.run_matrix(symbol, length) == slow
            slow = repair._times(slow, step)


def test_no_conversations(spark):
    fixed = repair.repair(spark, spark.createDataFrame([], SCHEMA))
    assert fixed.report.count() == 0 and fixed.turns.count() == 0 and repair.digests(spark, fixed.turns).count() == 0
