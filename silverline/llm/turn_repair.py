"""Repair conversations whose turns are missing, repeated, cut off or out of order.

A conversation should read: perhaps a system turn, then user and assistant in
alternation. The cheapest edits that make it so are found with Viterbi's algorithm
over four states (nothing yet, after system, after user, after assistant).

A conversation of any length is worked on in chunks, side by side. Each chunk but
the last starts from made-up costs of what follows it. Costs from different starts
soon differ by a constant only, which changes no decision, so a second pass from the
neighbour's costs settles most chunks; passes are repeated until none changes.
Tracing the edits forward is stitched together in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.arrow_text import map_batches
from silverline.llm.bpe import spans
from silverline.session import checkpoint_root, run_folder

CHUNK_TURNS = 1024
SPACES = " \t\n\v\f\r"
#: Costs of the edits.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: What can be wrong with a turn; the first of these counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
INITIALS = "sua"
OTHER = len(INITIALS)
#: Pairs of neighbouring roles that may stand side by side, by position in INITIALS.
LEGAL = np.zeros((4, 4), bool)
LEGAL[[0, 1, 2], [1, 2, 1]] = True

# ---------------------------------------------------------------- edits of one turn

#: The state after a new or rerolled turn: user everywhere, assistant after user.
ONWARD = np.array([2, 2, 3, 2])
#: The states in which a turn with a given initial can be kept, and where it leads.
KEPT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}
#: What an ended conversation costs from each state: what is missing gets inserted.
ENDED = np.array([0, 2 * INSERT, INSERT, 0])
#: Edits that use up a turn. Among equally cheap ones the first letter in the alphabet wins.
LETTERS = np.frombuffer(b"DKRI", np.uint8)
D, K, R, I = range(4)
NEVER = 1 << 20


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state by kind of turn (initial * 4 + fault), state and edit."""
    costs, states = np.full((16, 4, 3), NEVER), np.zeros((16, 4, 3), np.int64)
    for initial in range(4):
        for fault in range(4):
            kind, extra = initial * 4 + fault, CUT_OFF * (fault == TRUNCATED)
            costs[kind, :, D], states[kind, :, D] = DELETE, np.arange(4)
            if fault in (BLANK, DUPLICATE):
                continue
            costs[kind, :, R], states[kind, :, R] = REROLE + extra, ONWARD
            for (state, kept), after in KEPT.items():
                if kept == initial:
                    costs[kind, state, K], states[kind, state, K] = KEEP + extra, after
    return costs, states


COSTS, STATES = _edit_tables()


def _steps(firsts: np.ndarray, sizes: np.ndarray, back: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-th turns of all chunks, for each n: which chunks have one, and their rows."""
    order = np.argsort(-sizes, kind="stable")
    alive = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    for step, count in enumerate(alive):
        use = order[:count]
        yield use, firsts[use] + (sizes[use] - 1 - step if back else step)


def backward(kinds: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Costs from the start of each chunk by state, and the best edit of each turn by state.

    ``after`` holds the costs of what follows each chunk, by state.
    """
    costs, best = after.copy(), np.zeros((len(kinds), 4), np.int8)
    for use, rows in _steps(np.cumsum(sizes) - sizes, sizes, back=True):
        kind, then = kinds[rows], costs[use]
        ways = COSTS[kind] + then[np.arange(len(use))[:, None, None], STATES[kind]]
        least = ways.min(2)
        for _ in range(2):  # at most two turns are inserted in a row
            least = np.minimum(least, INSERT + least[:, ONWARD])
        inserted = INSERT + least[:, ONWARD] == least
        choice = np.where(ways[:, :, K] == least, K, R)
        choice = np.where(inserted, I, choice)
        best[rows] = np.where(ways[:, :, D] == least, D, choice)
        costs[use] = least
    return costs, best


def forward(kinds: np.ndarray, sizes: np.ndarray, best: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, ...]:
    """Follow the best edits: end state of each chunk; state, insertions and edit at each turn."""
    states = states.copy()
    begun, inserted, edits = (np.zeros(len(kinds), np.int64) for _ in range(3))
    for use, rows in _steps(np.cumsum(sizes) - sizes, sizes, back=False):
        state = states[use]
        begun[rows] = state
        for _ in range(2):
            insert = best[rows, state] == I
            inserted[rows] += insert
            state = np.where(insert, ONWARD[state], state)
        edits[rows] = best[rows, state]
        states[use] = STATES[kinds[rows], state, edits[rows]]
    return states, begun, inserted, edits


# ---------------------------------------------------------------- chunks

def judged_turns(turns: DataFrame) -> DataFrame:
    """All turns with their first fault; equal turns are told apart by ``copy``."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[
        F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    told = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    distinct = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("told", told)
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = distinct.groupBy("conv_id", "told").agg(F.count("*").alias("n"), F.min(place).alias("first")).filter("n > 1")
    again = again.select(F.col("conv_id").alias("c"), F.col("told").alias("t"), "first")
    each = distinct.join(again, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("told") == F.col("t")), "left") \
        .withColumn("later", F.coalesce(place != F.col("first"), F.lit(False))) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    core = F.rtrim("text", F.lit(SPACES))
    fault = F.when(core == "", BLANK).when(F.col("later") | (F.col("copy") > 1), DUPLICATE) \
             .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    return each.select("conv_id", "turn", "role", "text", "told", "copy", fault.alias("fault"))


def chunk_table(turns: DataFrame) -> DataFrame:
    """Chunks of consecutive turns: conv_id, place (ascending), whole, works, kinds (a byte per turn), roles, texts.

    ``whole`` marks a chunk that surely is all of its conversation, ``works`` one
    with turns that need not be deleted. Turns of equal number are ordered by role
    and text.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = batch["conv_id"].fill_null(0).to_numpy()
            missing = batch["conv_id"].is_null().to_numpy(zero_copy_only=False)
            new = np.flatnonzero((np.diff(ids) != 0) | (np.diff(missing) != 0)) + 1
            starts = np.append(0, new)
            sizes = np.diff(np.append(starts, len(ids)))
            parts = -(-sizes // CHUNK_TURNS)
            whole = parts == 1
            whole[[0, -1]] = False  # may go on in the neighbouring batch
            whole = np.repeat(whole, parts)
            starts = np.repeat(starts, parts) + spans(np.zeros(len(parts), np.int64), parts) * CHUNK_TURNS
            initials = pc.index_in(pc.utf8_slice_codeunits(batch["role"], 0, 1), pa.array(list(INITIALS)))
            kinds = (initials.fill_null(OTHER).to_numpy() * 4 + batch["fault"].to_numpy()).astype(np.uint8)
            works = np.add.reduceat(~np.isin(kinds % 4, [BLANK, DUPLICATE]), starts, dtype=np.int64) > 0
            offsets = pa.array(np.append(starts, len(ids)), pa.int32())
            raw = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(kinds.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(pa.array(starts)), pa.array(place + np.arange(len(starts))), pa.array(whole), pa.array(works), raw,
                 *(pa.ListArray.from_arrays(offsets, batch[c]) for c in ("role", "text"))],
                ["conv_id", "place", "whole", "works", "kinds", "roles", "texts"])
            place += len(starts)

    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.substring("text", 1, 32), F.col("told"), F.col("copy")]
    return map_batches(judged_turns(turns).repartitionByRange(*order).sortWithinPartitions(*order)
                       .select("conv_id", "role", "text", "fault"), work,
                       "conv_id long, place long, whole boolean, works boolean, kinds binary, roles array<string>, texts array<string>")


def _kinds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    raw = batch["kinds"].to_pylist()
    return np.frombuffer(b"".join(raw), np.uint8).astype(np.int64), np.array([len(r) for r in raw], np.int64)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, 4)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 4, 4, dtype=np.int32), pa.array(rows.ravel(), pa.int64()))


def _array(values: np.ndarray | list[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])


def stitched(chunks: DataFrame) -> DataFrame:
    """For each chunk: place, after (costs of what follows), state (at its start), last (of its conversation).

    ``chunks`` has conv_id, place and kinds. Only chunks whose neighbour's costs
    changed, other than by a constant, are worked on again.
    """
    checkpoint_root(chunks.sparkSession)
    in_order = Window.partitionBy("conv_id").orderBy("place")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kinds, sizes = _kinds(batch)
            costs, best = backward(kinds, sizes, _vectors(batch["after"]))
            ends = [forward(kinds, sizes, best, np.full(len(sizes), state))[0] for state in range(4)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("conv_id", "place", "kinds", "after")), _lists(costs - costs.min(1)[:, None]),
                 _lists(np.stack(ends, 1))], ["conv_id", "place", "kinds", "after", "costs", "ends"])

    schema = "conv_id long, place long, kinds binary, after array<long>, costs array<long>, ends array<long>"
    last = F.lead("place").over(in_order).isNull()
    start = chunks.select("conv_id", "place", "kinds", F.when(last, _array(ENDED)).otherwise(_array([0] * 4)).alias("after"))
    found = map_batches(start, settle, schema).checkpoint()
    while True:
        # The costs after a chunk are those from the start of the next one.
        wanted = found.withColumn("wanted", F.coalesce(F.lead("costs").over(in_order), _array(ENDED))).checkpoint()
        changed = wanted.filter("after <> wanted")
        if changed.isEmpty():
            break
        again = map_batches(changed.select("conv_id", "place", "kinds", F.col("wanted").alias("after")), settle, schema)
        found = again.union(wanted.filter("after = wanted").select(again.columns)).checkpoint()
    states = found.select("conv_id", "place", "after", "ends", last.alias("last"), F.lit(0).cast("long").alias("state"))
    while True:
        # Each chunk starts in the state in which the one before it ends.
        before = F.lag(F.get("ends", F.col("state").cast("int"))).over(in_order)
        wanted = states.withColumn("wanted", F.coalesce(before, F.lit(0))).checkpoint()
        if wanted.filter("state <> wanted").isEmpty():
            return wanted.select("place", "after", "state", "last")
        states = wanted.withColumn("state", F.col("wanted")).drop("wanted")


# ---------------------------------------------------------------- the operator

ROLES = {2: "user", 3: "assistant"}  # of inserted and rerolled turns, by the state that they lead to
PIECE = ("conv_id long, place long, whole boolean, roles array<string>, texts array<string>, audit string, cost long, blank long, "
         "duplicate long, truncated long, illegal long, first int, final int")


def _inserted(state: int, count: int) -> list[str]:
    roles = []
    for _ in range(count):
        state = int(ONWARD[state])
        roles.append(ROLES[state])
    return roles


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the best edits to chunks whose neighbours are settled."""
    for batch in batches:
        if not batch.num_rows:
            continue
        kinds, sizes = _kinds(batch)
        starts = np.cumsum(sizes) - sizes
        _, best = backward(kinds, sizes, _vectors(batch["after"]))
        ends, begun, inserted, edits = forward(kinds, sizes, best, batch["state"].to_numpy())
        state = begun.copy()
        for turn in range(2):
            state = np.where(inserted > turn, ONWARD[state], state)
        after = STATES[kinds, state, edits]
        cost = np.add.reduceat(INSERT * inserted + COSTS[kinds, state, edits], starts)
        faults = [np.add.reduceat(kinds % 4 == fault, starts, dtype=np.int64) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        initials = kinds // 4
        wrong = np.append(~LEGAL[initials[:-1], initials[1:]], False)
        wrong[np.cumsum(sizes) - 1] = False
        illegal = np.add.reduceat(wrong, starts, dtype=np.int64)
        rows = []
        for i in range(batch.num_rows):
            roles, texts, audit = [], [], []
            found = batch["roles"][i].as_py(), batch["texts"][i].as_py()
            for at, role, text in zip(range(starts[i], starts[i] + sizes[i]), *found):
                extra = _inserted(begun[at], inserted[at])
                roles += extra
                texts += [""] * len(extra)
                audit.append("I" * len(extra) + "DKR"[edits[at]])
                if edits[at] != D:
                    roles.append(role if edits[at] == K else ROLES[int(after[at])])
                    texts.append(text)
            row = {"conv_id": batch["conv_id"][i].as_py(), "place": batch["place"][i].as_py(), "whole": batch["whole"][i].as_py(),
                   "roles": roles, "texts": texts, "audit": "".join(audit), "cost": int(cost[i]),
                   **{name: int(n[i]) for name, n in zip(("blank", "duplicate", "truncated"), faults)},
                   "illegal": int(illegal[i]), "first": int(initials[starts[i]]), "final": int(initials[starts[i] + sizes[i] - 1])}
            rows.append(row)
            # What the end still lacks comes after all turns, also after deleted ones in later chunks.
            closing = _inserted(int(ends[i]), int(ENDED[ends[i]]) // INSERT) if batch["last"][i].as_py() else []
            if closing:
                end = {"roles": closing, "texts": [""] * len(closing), "audit": "I" * len(closing), "cost": INSERT * len(closing)}
                if row["whole"]:
                    row |= {c: row[c] + v for c, v in end.items()}
                else:
                    rows.append({"conv_id": row["conv_id"], "place": 1 << 62, "whole": False, **end, "blank": 0, "duplicate": 0,
                                 "truncated": 0, "illegal": 0, "first": None, "final": None})
        yield pa.RecordBatch.from_pylist(rows, _schema())


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in PIECE.split(", "))])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations in pieces, with what was wrong and what was done.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as one
    space, null turns come first, and turns without a conv_id are a conversation of
    their own. Per piece: conv_id, place (pieces of a conversation in order), whole
    (it is the only piece), roles and texts of the turns that remain, audit (an
    initial per edit: delete, insert, keep, rerole), cost, counts of blank, duplicate
    and truncated turns, illegal (neighbours whose roles don't follow each other),
    and the first and final role's number for comparison with the next piece.
    """
    path = f"{run_folder(turns.sparkSession, 'turns')}/chunks"
    chunk_table(turns).write.parquet(path)
    chunks = turns.sparkSession.read.parquet(path)
    alone = {"after": _array(ENDED), "state": F.lit(0).cast("long"), "last": F.lit(True)}
    parts = chunks.filter("not whole")
    settled = stitched(parts.filter("works").select("conv_id", "place", "kinds"))
    # A chunk of turns that must go changes no state and needs no costs.
    joined = parts.join(settled, "place", "left").withColumns({c: F.coalesce(c, F.lit(False) if c == "last" else v) for c, v in alone.items()})
    names = ["conv_id", "place", "whole", "kinds", "roles", "texts", "after", "state", "last"]
    return map_batches(chunks.filter("whole").withColumns(alone).select(names).union(joined.select(names)), _repaired, PIECE)


SUMMARY = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def conversation_summaries(pieces: DataFrame) -> DataFrame:
    """One row per conversation: summed counts and cost, the whole audit, and the SHA-256 of its ``role:text`` lines.

    A conversation in many pieces is read piece by piece, never held as a whole.
    """
    sums = ["blank", "duplicate", "truncated", "illegal", "cost"]
    line = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit(":"), t["texts"]))
    lined = pieces.withColumn("lines", F.array_join(line, "\n"))
    whole = lined.filter("whole").select("conv_id", *sums, "audit", F.sha2("lines", 256).alias("repaired_sha256"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def finished() -> pa.RecordBatch:
            row = {"conv_id": now["conv_id"], **{c: now[c] for c in sums}, "audit": "".join(now["audit"]),
                   "repaired_sha256": now["digest"].hexdigest()}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for piece in batch.to_pylist():
                if now is None or now["conv_id"] != piece["conv_id"]:
                    if now:
                        yield finished().cast(out)
                    now = {"conv_id": piece["conv_id"], **dict.fromkeys(sums, 0), "audit": [], "digest": hashlib.sha256(),
                           "begun": False, "final": None}
                for c in sums:
                    now[c] += piece[c]
                if piece["first"] is not None:
                    now["illegal"] += now["final"] is not None and not LEGAL[now["final"], piece["first"]]
                    now["final"] = piece["final"]
                now["audit"].append(piece["audit"])
                if piece["lines"]:
                    now["digest"].update((b"\n" if now["begun"] else b"") + piece["lines"].encode())
                    now["begun"] = True
        if now:
            yield finished().cast(out)

    out = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in sums), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    parts = lined.filter("not whole").select("conv_id", "place", *sums, "audit", "first", "final", "lines") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return whole.union(map_batches(parts, join, SUMMARY).select(whole.columns))


def turn_gaps(turns: DataFrame) -> DataFrame:
    """Per conversation (conv_id), how many turn numbers are missing between its first and last one."""
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations`` (conv_id), and what repairing its ``turns`` took.

    Conversations without turns have zeros, an empty audit and the hash of empty text.
    """
    found = conversation_summaries(repaired_turns(turns))
    gaps = turn_gaps(turns)
    each = conversations.select("conv_id").distinct()
    for part in (gaps, found):
        same = part.withColumnRenamed("conv_id", "c")
        each = each.join(same, F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return each.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}) \
        .select("conv_id", *counts, "audit", "repaired_sha256")
