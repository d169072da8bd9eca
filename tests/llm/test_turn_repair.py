"""Conversation repair against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from silverline.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, extra string"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
FULL = {"u": "user", "a": "assistant"}


def brute_force(rows):
    """Faults, least cost, least audit and repaired lines of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        core = text.rstrip(turn_repair.SPACES)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, state, inserted=0):
        ways = []
        if i == len(rows):
            if state in ("", "a"):
                return 0, "", ()
        else:
            _, role, text = rows[i]
            cost, audit, lines = best(i + 1, state)
            ways.append((cost + 2, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                if role[:1] in NEXT[state]:
                    cost, audit, lines = best(i + 1, role[:1])
                    ways.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                for new in set(NEXT[state]) & set(FULL):
                    cost, audit, lines = best(i + 1, new)
                    ways.append((cost + 1 + extra, "R" + audit, (f"{FULL[new]}:{text}", *lines)))
        if inserted < 3:
            for new in set(NEXT[state]) & set(FULL):
                cost, audit, lines = best(i, new, inserted + 1)
                ways.append((cost + 5, "I" + audit, (f"{FULL[new]}:", *lines)))
        return min(ways) if ways else (10**6, "", ())

    cost, audit, lines = best(0, "")
    initials = [r[1][:1] for r in rows]
    turns = [r[0] for r in rows if r[0] is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, count):
    pick = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", None]
    return [(None if pick.random() < 0.05 else i + pick.choice([0, 0, 0, 3]), pick.choices(roles, [8, 8, 1, 1, 1])[0],
             pick.choice([f"text {i}.", f"text {i}", "same!", "", " \t", None, f"odd {i}? \n"])) for i in range(count)]


@pytest.mark.parametrize("chunk", [1, 3, 1024])
def test_repairs_match_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(turn_repair, "CHUNK_TURNS", chunk)
    talks = {i: made_up(i, 1 + i % 12) for i in range(60)} | {100: made_up(100, 60), 101: [(i, "user", "again.") for i in range(40)],
                                                             None: made_up(7, 5)}
    rows = [(c, *r, "clash") for c, talk in talks.items() for r in talk]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    conversations = spark.createDataFrame([(c,) for c in [*talks, 999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(conversations, turns).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {c: brute_force(talk) for c, talk in talks.items()}


def test_no_turns_at_all(spark):
    none = spark.createDataFrame([], TURNS)
    assert turn_repair.repaired_turns(none).count() == 0 and turn_repair.repair_report(none, none).count() == 0


def test_costs_from_other_starts_end_up_a_constant_apart():
    import numpy as np

    pick = np.random.default_rng(3)
    kinds, sizes = pick.choice([0, 4, 8, 7, 11], 400), np.array([400])
    ends = [turn_repair.backward(kinds, sizes, np.array([start]))[0][0] for start in ([0, 0, 0, 0], [0, 10, 5, 0], [9, 0, 7, 2])]
    assert all((e - e.min()).tolist() == (ends[0] - ends[0].min()).tolist() for e in ends)
