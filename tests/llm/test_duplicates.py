"""Near-duplicates, repeated lines and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from silverline.llm import line_dedup, simhash
from silverline.operators.components import connected_components
from tests.llm.conftest import words


def groups_of(nodes: list, linked) -> dict:
    """The smallest node that each node reaches through linked pairs."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if root(a) != root(b) and linked(a, b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {n: root(n) for n in nodes}


# ---------------------------------------------------------------- components

def test_components_of_chains_stars_and_repeated_links(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (201, 7), (100, 101), (130, 250)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {n: 7 for n in [7, *range(100, 141), *range(200, 260)]}
    assert connected_components(links.limit(0)).count() == 0


# ---------------------------------------------------------------- fingerprints

def fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    base = words(1, 300).split()
    texts = {i: " ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]]) for i in range(30)}
    texts |= {40: None, 41: "", 42: " \n", 43: "One Word", 44: "one word", 45: texts[3], 46: words(9, 600)}
    rows = [(i, t, 0) for i, t in texts.items()] + [(45, texts[3], 0), (None, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code int")
    found = simhash.near_duplicates(docs).collect()
    prints = {i: fingerprint(t) for i, t in texts.items()}
    want = groups_of(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(found) == len(rows)
    for row in found:
        assert row.component_id == (None if row.doc_id is None else want[row.doc_id])
        assert row.fingerprint == format(prints[45 if row.doc_id is None else row.doc_id], "016x")
    assert len(set(want.values())) < len(texts) - 5
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("crowd", [2, 64])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, max_bits, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    pick = random.Random(max_bits)
    codes = {pick.getrandbits(64) for _ in range(6)}
    for _ in range(2):  # clouds of fingerprints that differ in a few bits
        codes |= {c ^ 1 << pick.randrange(64) for c in list(codes) for _ in range(4)}
    codes = sorted(codes)
    frame = spark.createDataFrame([(simhash.signed(c), i) for i, c in enumerate(codes)], "code long, id long")
    links = {(r.a, r.b) for r in simhash.fingerprint_links(frame, max_bits).collect()}
    assert all((codes[a] ^ codes[b]).bit_count() <= 2 * max(max_bits, 1) for a, b in links)
    nodes = list(range(len(codes)))
    assert groups_of(nodes, lambda a, b: (a, b) in links or (b, a) in links) == \
        groups_of(nodes, lambda a, b: (codes[a] ^ codes[b]).bit_count() <= max_bits)


def test_thresholds_lose_no_pair():
    random_bits = np.random.default_rng(0).integers(0, 2, (500, 64))
    together = random_bits.T @ random_bits
    for rows in (500, 10**11):
        for max_bits in (0, 1, 2, 3):
            plan = simhash.plan_partitions(rows, together, max_bits)
            assert sum(t + 1 for _, t in plan) == max_bits + 1
            assert all(a & b == 0 for i, (a, _) in enumerate(plan) for b, _ in plan[i + 1:])


# ---------------------------------------------------------------- lines

def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(pick: random.Random, line: str, count: int) -> str:
    for _ in range(count):
        at = pick.randrange(len(line))
        line = line[:at] + pick.choice(["", "x", "y" + line[at]]) + line[at + 1:]
    return line


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(1)
    base = ["".join(pick.choices("abé c", k=pick.randint(25, 60))) for _ in range(20)]
    lines = base + [edited(pick, b, pick.randint(0, 4)) for b in base for _ in range(5)]
    texts = {i: "\n".join(pick.choice(lines) if pick.random() < 0.6 else words(1000 * i + j, 9) for j in range(pick.randint(0, 6)))
             for i in range(60)}
    texts |= {70: None, 71: "", 72: "short\nshort", 73: "\n\n", 74: "other\nshort\nshore\n "}
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts.items()], "doc_id long, text string, line string")
    found = {r.doc_id: r.repeated_lines for r in line_dedup.count_repeated_lines(docs).collect()}
    full = [(i, j, line) for i, t in sorted(texts.items()) for j, line in enumerate((t or "").split("\n")) if line.strip()]
    near = groups_of(full, lambda a, b: a[2] == b[2] or min(len(a[2].strip()), len(b[2].strip())) >= 25
                     and abs(len(a[2]) - len(b[2])) <= 2 and edits(a[2], b[2]) <= 2)
    want = defaultdict(list)
    for line in full:
        if near[line] != line:
            want[line[0]].append(line[1])
    assert found == {i: want[i] for i in texts}
    assert sum(map(len, want.values())) > 20
    left = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    for i, text in texts.items():
        kept = [line for j, line in enumerate((text or "").split("\n")) if j not in want[i]]
        assert left[i].text == (text if text is None else "\n".join(kept))
        assert left[i].line == "k"


def test_close_lines_share_a_fine_entry():
    pick = random.Random(8)
    for number in range(300):
        line = words(number, 12)[:pick.randint(9, 60)]
        other = edited(pick, line, pick.randint(0, 1)) if pick.random() < 0.5 else line[pick.randint(0, 2):]
        rows, keys = line_dedup.fine_entries(pa.array([line, other]), 2)
        assert set(keys[rows == 0]) & set(keys[rows == 1]), (line, other)


def test_crowded_entries_lose_no_close_line(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 10)
    pick = random.Random(5)
    lines = ["This form was filled in by " + words(i, 6) for i in range(80)]
    lines += [edited(pick, line, pick.randint(1, 3)) for line in lines]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    near = groups_of(list(range(len(lines))), lambda a, b: edits(lines[a], lines[b]) <= 2)
    found = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {i for i, first in near.items() if i != first} and len(found) > 40


def test_repeated_rows_and_missing_ids_keep_their_lines(spark):
    line = "a line that is long enough to take part"
    docs = spark.createDataFrame([(1, line), (1, line), (None, line), (2, line)], "doc_id long, text string")
    left = line_dedup.without_repeated_lines(docs).collect()
    assert sorted(left, key=str) == sorted([(1, line), (1, line), (None, line), (2, "")], key=str)
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- passages


def cut(texts: list[bytes], length: int = 400) -> list[tuple[int, int, bytes]]:
    """Bytes removed, spans removed and bytes left, by looking at every string of the length."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((gone & ~np.append(False, gone[:-1])).sum())
        out.append((int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])))
    return out


def test_close_pairs_of_very_different_lengths():
    lines = pa.array(["short line", "short line!", "x" * 3000, "x" * 2999 + "y"], pa.large_string())
    found = line_dedup.connect(np.zeros(4, np.int64), lines, 2)
    assert sorted(zip(*map(np.ndarray.tolist, found))) == [(0, 1), (2, 3)]


def spans_of(table: pa.Table) -> list[tuple]:
    spans = table.group_by("around").aggregate([("low", "min"), ("high", "max")]).select(["around", "low_min", "high_max"])
    return sorted(tuple(row.values()) for row in spans.to_pylist())
