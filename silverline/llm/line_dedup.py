"""Remove lines that repeat, exactly or with a few edits, across documents.

Lines within ``MAX_EDITS`` edits are found by a segment partition: a line is cut
into one segment more than the edits allowed, so one segment of it must appear
unchanged, and near its old place, in any line that close. Lines are listed under
the digests of their segments and, for every length they could match, of the
substrings that could equal a segment there. Lines that share an entry are
compared with a banded, bit-parallel edit distance. Where very many lines share
one, as filled-in forms do, they are listed again, now under all that two close
lines have in common if they are cut into more segments.

Lines that are close are one class, also through others. The first line of a
class (by doc_id, then position) stays, all later ones go. In short lines a few
edits change much, so they only repeat if they are equal. Blank lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.arrow_text import free_name, importing, map_batches, map_text
from silverline.operators.components import connected_components
from silverline.session import run_folder, table_path

MAX_EDITS = 2
#: Shorter lines are close only to equal ones.
MIN_CHARS = 25
SLICE_BYTES = 1 << 22
#: Listed lines that are compared together; the lines of one entry always are.
GROUP_ROWS = 20000
#: Lines of an entry that more than this many share are cut into this many segments instead.
CROWD = 2000
FINE_PARTS = 8
FINE_BYTES = 1 << 18

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[:1] = 1
    return np.cumprod(values, dtype=np.uint64)


def mixed(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Spread the bits of 64-bit integers together with a salt."""
    values = values ^ (np.asarray(salt).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


# ---------------------------------------------------------------- lines

def long_lines(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The lines of at least ``min_chars`` characters: text number, position in it, and the line."""
    lists = pc.split_pattern(texts, "\n")
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    lines = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keep = pc.greater_equal(pc.utf8_length(pc.utf8_trim_whitespace(lines)), min_chars)
    chosen = keep.to_numpy(zero_copy_only=False)
    return owner[chosen], place[chosen], lines.filter(keep)


def line_ids(lines: pa.Array) -> np.ndarray:
    """A 64-bit digest of each line."""
    raw = lines.cast(pa.large_binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw)).view(np.int64)


def running_sums(lines: pa.Array) -> tuple[np.ndarray, ...]:
    """Start and size of each line, and what the digest (sums[b] - sums[a]) * back[a] of characters a to b needs."""
    codes = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * powers(BASE, len(codes)), dtype=np.uint64))
    return np.cumsum(size) - size, size, sums, powers(INVERSE, len(codes) + 1)


def segment_entries(lines: pa.Array, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """All entries of distinct lines: (line number, digest)."""
    start, size, sums, back = running_sums(lines)
    rows, digests, parts = [], [], max_edits + 1
    for shorter in range(max_edits + 1):  # the other line's length, from this one's down
        other = size - shorter
        short, longer = other // parts, other % parts
        for part in range(parts):
            # The last segments take the characters that are left over.
            extra = np.maximum(longer - (parts - part), 0)
            length = short + (part >= parts - longer)
            begin = short * part + extra
            for shift in range(max(-part, shorter - (max_edits - part)), min(part, shorter + (max_edits - part)) + 1):
                at = begin + shift
                ok = np.flatnonzero((other > 0) & (at >= 0) & (at + length <= size))
                first = start[ok] + at[ok]
                value = (sums[first + length[ok]] - sums[first]) * back[first]
                rows.append(ok)
                digests.append(mixed(value, other[ok] * parts + part))
    return np.concatenate(rows), np.concatenate(digests).view(np.int64)


def unchanged_stretches(parts: int, max_edits: int, longer: int) -> set[tuple[tuple[int, int, int], ...]]:
    """Where a line cut into ``parts`` segments can agree with one that has ``longer`` characters more.

    At most ``max_edits`` segments hold edits. Each result lists the stretches
    between them: first segment, end, and how far the other line has moved there.
    """
    found = set()
    for changed in combinations(range(parts), max_edits):
        for steps in product(range(-max_edits, max_edits + 1), repeat=max_edits):
            if sum(steps) == longer and sum(map(abs, steps)) <= max_edits:
                moved = [0, *np.cumsum(steps).tolist()]
                stretches = zip([0, *(c + 1 for c in changed)], [*changed, parts], moved)
                found.add(tuple(s for s in stretches if s[0] < s[1]))
    return found


def fine_entries(lines: pa.Array, max_edits: int, parts: int = FINE_PARTS) -> tuple[np.ndarray, np.ndarray]:
    """Entries that each stand for all but ``max_edits`` of a line's segments: (line number, digest)."""
    start, size, sums, back = running_sums(lines)
    rows, digests = [], []
    for shorter in range(max_edits + 1):
        other = size - shorter
        borders = [other * part // parts for part in range(parts + 1)]
        for stretches in unchanged_stretches(parts, max_edits, shorter):
            ok = np.flatnonzero((other > 0) & np.all([(borders[a] + moved >= 0) & (borders[b] + moved <= size)
                                                      for a, b, moved in stretches], axis=0))
            value = other[ok].astype(np.uint64)
            for a, b, moved in stretches:
                first, last = (start[ok] + borders[x][ok] + moved for x in (a, b))
                value = mixed(value + (sums[last] - sums[first]) * back[first], a * parts + b)
            rows.append(ok)
            digests.append(value)
    return np.concatenate(rows), np.concatenate(digests).view(np.int64)


def within_edits(patterns: np.ndarray, sizes: np.ndarray, texts: np.ndarray, lengths: np.ndarray,
                 max_edits: int) -> np.ndarray:
    """Whether each pattern is within ``max_edits`` edits of its text.

    Rows of characters are padded with 0 to equal width. For each number of
    edits, the cells of the band around the diagonal are bits of one integer, so
    a step along the texts updates the whole band of every pair at once.
    """
    width = 2 * max_edits + 1
    near = np.abs(sizes - lengths) <= max_edits
    padded = np.pad(patterns, ((0, 0), (max_edits, max_edits + max(texts.shape[1] - patterns.shape[1], 0))))
    band = np.uint32((1 << width) - 1)
    states = [np.full(len(patterns), sum(1 << (max_edits + i) for i in range(d + 1)), np.uint32) for d in range(max_edits + 1)]
    found = np.zeros(len(patterns), bool)
    final = np.clip(sizes - lengths + max_edits, 0, width - 1).astype(np.uint32)
    for step in range(texts.shape[1] + 1):
        if not states[-1].any():
            break
        over = near & (lengths == step)
        found[over] = states[-1][over] >> final[over] & 1 == 1
        if step == texts.shape[1]:
            break
        same = np.zeros(len(patterns), np.uint32)
        for bit in range(width):
            # Bit b of a row stands for the pattern's first (row - max_edits + b) characters.
            same |= (padded[:, step + bit] == texts[:, step]).astype(np.uint32) << np.uint32(bit)
        before = states
        states = [before[0] & same]
        for edits in range(1, max_edits + 1):
            states.append((before[edits] & same | before[edits - 1] | before[edits - 1] >> np.uint32(1)
                           | states[edits - 1] << np.uint32(1)) & band)
    return found


def letter_counts(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each line has the characters of each of 32 kinds."""
    line = np.repeat(np.arange(len(sizes)), sizes)
    return np.bincount(line * 32 + codes % 32, minlength=32 * len(sizes)).reshape(-1, 32).astype(np.int32)


def close_pairs(codes: np.ndarray, sizes: np.ndarray, letters: np.ndarray, a: np.ndarray, b: np.ndarray,
                max_edits: int) -> np.ndarray:
    """Compare lines a with lines b, in blocks of similar length.

    An edit changes at most two letter counts by one, so most pairs that are too
    far apart are told from their counts.
    """
    found = np.zeros(len(a), bool)
    starts = np.cumsum(sizes) - sizes
    maybe = np.flatnonzero(np.abs(sizes[a] - sizes[b]) <= max_edits)
    maybe = maybe[np.abs(letters[a[maybe]] - letters[b[maybe]]).sum(1) <= 2 * max_edits]
    order = maybe[np.argsort(np.maximum(sizes[a[maybe]], sizes[b[maybe]]), kind="stable")]
    at = 0
    while at < len(order):
        rows = order[at:at + 4096]
        widest = int(np.maximum(sizes[a[rows]], sizes[b[rows]]).max())
        rows = rows[:max(1, (1 << 22) // widest)]

        def block(lines: np.ndarray) -> np.ndarray:
            columns = np.arange(widest)
            inside = columns < sizes[lines][:, None]
            return np.where(inside, codes[np.where(inside, starts[lines][:, None] + columns, 0)] + 1, 0)

        found[rows] = within_edits(block(a[rows]), sizes[a[rows]], block(b[rows]), sizes[b[rows]], max_edits)
        at += len(rows)
    return found


def connect(groups: np.ndarray, lines: pa.Array, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link lines of each group (ascending numbers) so that all close ones are connected.

    In every round each group compares one line with those not yet connected. A
    line that is close to a connected one needs no further comparison, so a group
    of near copies takes few rounds.
    """
    codes = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = letter_counts(codes, sizes)
    count = len(groups)
    rows = np.arange(count)
    reached, done = np.zeros(count, bool), np.zeros(count, bool)
    left, right = [], []
    while len(rows):
        firsts = np.flatnonzero(np.append(True, groups[rows][1:] != groups[rows][:-1]))
        rank = rows + count * (~reached[rows] + 2 * done[rows].astype(np.int64))
        pivot = np.minimum.reduceat(rank, firsts) % count
        done[pivot] = reached[pivot] = True
        pivots = np.repeat(pivot, np.diff(np.append(firsts, len(rows))))
        open_ = ~reached[rows]
        a, b = pivots[open_], rows[open_]
        near = close_pairs(codes, sizes, letters, a, b, max_edits)
        left.append(a[near])
        right.append(b[near])
        reached[b[near]] = True
        # A group is over when it has nothing left to reach.
        waiting = np.add.reduceat(~reached[rows], firsts, dtype=np.int64) > 0
        rows = rows[np.repeat(waiting, np.diff(np.append(firsts, len(rows)))) & ~done[rows]]
    return (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``rows`` rows that never cut a key's rows apart."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows < rows:
            continue
        keys = held[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if cut:
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held


# ---------------------------------------------------------------- the operator

def line_table(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: its digest, doc_id and position."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        owner, place, lines = long_lines(part["text"], 1)
        return pa.RecordBatch.from_arrays([pa.array(line_ids(lines)), part["doc_id"].take(pa.array(owner)), pa.array(place)],
                                          ["line", "doc_id", "place"])

    return map_text(docs.select("doc_id", "text"), work, "line long, doc_id long, place long", limit=SLICE_BYTES)


def shared_entries(entries: DataFrame) -> DataFrame:
    """The entries (key, line) that different lines share, each key's lines being numbered."""
    inside = Window.partitionBy("key").orderBy("line")
    beside = entries.select("key", "line", F.dense_rank().over(inside).alias("number"),
                            F.lag("line").over(inside).alias("before"), F.lead("line").over(inside).alias("after"))
    shared = beside.filter("before <> line or after <> line").select("key", "line", "number")
    folder = run_folder(entries.sparkSession, "line_entries")
    shared.write.parquet(folder)
    return entries.sparkSession.read.parquet(folder)


def coarse_table(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """The entries of all lines of at least ``min_chars`` characters: key, line."""

    def listed(part: pa.RecordBatch) -> pa.RecordBatch:
        lines = long_lines(part["text"], min_chars)[2].dictionary_encode().dictionary
        rows, keys = segment_entries(lines, max_edits)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(line_ids(lines)[rows])], ["key", "line"])

    return map_text(docs.select("text"), listed, "key long, line long", limit=SLICE_BYTES)


def fine_table(texts: DataFrame, max_edits: int) -> DataFrame:
    """The finer entries of some lines (line, text): key, line."""

    def listed(part: pa.RecordBatch) -> pa.RecordBatch:
        rows, keys = fine_entries(part["text"], max_edits)
        return pa.RecordBatch.from_arrays([pa.array(keys), part["line"].take(pa.array(rows))], ["key", "line"])

    return map_text(texts, listed, "key long, line long", limit=FINE_BYTES)


def line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The texts of the lines (line, doc_id, place): columns line, text."""
    wanted = places.groupBy("doc_id").agg(F.collect_list("line").alias("lines"), F.collect_list("place").alias("places"))

    def pick(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for text, places_ in zip(part["text"].to_pylist(), part["places"].to_pylist()):
            split = text.split("\n")
            texts += [split[p] if p < len(split) else "" for p in places_]
        return pa.RecordBatch.from_arrays([part["lines"].flatten(), pa.array(texts, pa.string())], ["line", "text"])

    return map_text(docs.join(wanted, "doc_id"), pick, "line long, text string", limit=SLICE_BYTES)


def close_lines(entries: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Links (a, b) that connect all close lines of each entry."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", GROUP_ROWS):
            ids = table["line"].to_numpy()
            a, b = connect(table["key"].to_numpy(), table["text"].combine_chunks(), max_edits)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    together = entries.select("key", "line").join(texts, "line").repartition("key").sortWithinPartitions("key")
    return map_batches(together, links, "a long, b long")


def line_classes(docs: DataFrame, lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The class of every line that is close to a different one: columns node (a line's digest), component."""
    spark = docs.sparkSession
    entries = shared_entries(coarse_table(docs, max_edits, min_chars))

    def texts_of(listed: DataFrame) -> DataFrame:
        first = lines.join(listed.select("line").distinct(), "line", "left_semi") \
                     .groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("at")).select("line", "at.*")
        return line_texts(docs, first)

    crowded = entries.filter(F.col("number") == CROWD + 1).select("key").distinct()
    if crowded.isEmpty():
        return connected_components(close_lines(entries, texts_of(entries), max_edits))
    folder = run_folder(spark, "crowded_lines")
    texts_of(entries.join(crowded, "key", "left_semi")).write.parquet(folder)
    crowd = spark.read.parquet(folder)
    entries = entries.join(crowded, "key", "left_anti")
    finer = close_lines(shared_entries(fine_table(crowd, max_edits)), crowd, max_edits)
    return connected_components(close_lines(entries, texts_of(entries), max_edits).union(finer))


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines to remove: doc_id, place (from 0), and the class that each belongs to.

    Rows without a doc_id take no part. Rows that repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    folder = run_folder(spark, "lines")
    line_table(docs).write.parquet(folder)
    lines = spark.read.parquet(folder)
    classes = line_classes(docs, lines, max_edits, min_chars)
    # The lines' own table is grouped first, so that a very common line is one row in the joins.
    first = lines.groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("at"), F.count("*").alias("n"))
    known = first.join(classes, first["line"] == classes["node"], "left") \
                 .select("line", "at", "n", F.coalesce("component", "line").alias("class"))
    heads = known.groupBy("class").agg(F.min("at").alias("head"), F.sum("n").alias("n")).filter("n > 1")
    repeated = known.select("line", "class").join(heads, "class")
    return lines.join(repeated, "line").filter(F.struct("doc_id", "place") != F.col("head")) \
                .select("doc_id", "place", "class").distinct()


def count_repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, its lines, and the positions of those that an earlier line repeats.

    Every row of ``docs`` is returned; a null text has no lines.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("place")).alias("repeated"))
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.length("text") - F.length(F.translate("text", "\n", "")) + 1)
    return docs.select("doc_id", lines.cast("long").alias("n_lines")).join(gone, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("repeated", F.array().cast("array<long>")).alias("repeated_lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of their texts; all rows and columns stay."""

    @F.arrow_udf(T.StringType())
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept = []
        for text, gone in zip(texts.to_pylist(), places.to_pylist()):
            drop = set(gone or ())
            kept.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop) if drop and text else text)
        return pa.array(kept, pa.string())

    places = free_name(docs, "repeated_places")
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("place").alias(places))
    importing(docs.sparkSession)
    return docs.join(gone, "doc_id", "left").withColumn("text", cut("text", places)).select(*docs.columns)


def document_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The repeated lines of all documents."""
    return count_repeated_lines(spark.read.parquet(table_path(sf_dir, "documents")))
