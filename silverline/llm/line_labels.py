"""Keep documents whose lines are mostly content.

A linear-chain conditional random field labels the lines of a document as
content or boilerplate: each line speaks through a few plain measures (symbols,
capitals, repeated words, ...), and neighbouring lines tend to agree. Viterbi
decoding finds the best labelling of the whole sequence, and the share of text in
content lines decides whether the document stays. Counts that need no model
reject the shortest and most repetitive documents first.

The field is trained on documents with a quality label, all lines of a document
taking its label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.arrow_text import importing, map_batches, map_text, text_slices
from silverline.session import table_path

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Least share of a document's characters in content lines.
MIN_CONTENT = 0.5
#: The field is trained on at most this many labelled documents, picked by a hash of their id.
TRAINING_DOCUMENTS = 4000
SLICE_BYTES = 1 << 22

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
FEATURES = ["always", "symbols", "capitals", "digits", "exclamation marks", "repeated words", "word length",
            "few words", "ends a sentence", "seen before", "short words"]


def _is(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[data]


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct rows of some key columns: (row numbers, first rows)."""
    number = np.zeros(len(keys[0]), np.int64)
    first = np.zeros(0, np.int64)
    for key in keys:
        _, first, number = np.unique(number * (key.max(initial=0) + 1) + key, return_index=True, return_inverse=True)
    return number, first


class Lines:
    """The lines with words of some texts, with their measures, and counts for each text."""

    def __init__(self, texts: pa.Array):
        raw = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)  # every text ends with a line end
        count = len(raw)
        text_starts = np.cumsum([0, *(len(r) + 1 for r in raw)])[:-1]
        line_ends = np.flatnonzero(data == 10)
        starts = np.append(0, line_ends[:-1] + 1)
        text_of_line = np.searchsorted(text_starts, starts, "right") - 1

        def per_line(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, starts, dtype=np.int64)

        space = _is(data, SPACES)
        word_at = np.flatnonzero(~space & np.append(True, space[:-1]))
        words = pc.ascii_split_whitespace(texts).flatten()
        words = words.filter(pc.not_equal(words, "")).dictionary_encode()
        short = pc.less(pc.utf8_length(words.dictionary), 4).to_numpy(zero_copy_only=False)
        words = words.indices.to_numpy().astype(np.int64)
        line_of_word = np.searchsorted(starts, word_at, "right") - 1
        n_words = np.bincount(line_of_word, minlength=len(starts))
        characters = per_line(~space & (data & 0xC0 != 0x80))
        symbols = per_line(_is(data, SYMBOLS))
        line_text = pc.split_pattern(texts, "\n").flatten().dictionary_encode().indices.to_numpy()
        has_words = n_words > 0

        rows = np.flatnonzero(has_words)
        _, first = _distinct(text_of_line[rows], line_text[rows])
        again = np.ones(len(rows), bool)
        again[first] = False
        seen = np.zeros(len(starts), bool)
        seen[rows[again]] = True

        self.count = count
        self.text = text_of_line[rows]
        self.sizes = characters[rows]
        _, first = _distinct(line_of_word, words)
        distinct = np.bincount(line_of_word[first], minlength=len(starts))
        letters = np.maximum(characters, 1)
        last = data[np.maximum(line_ends - 1, 0)]
        self.measures = np.stack([
            np.ones(len(starts)), 5 * symbols / letters, 2 * per_line((data >= 65) & (data <= 90)) / letters,
            per_line((data >= 48) & (data <= 57)) / letters, 5 * per_line(data == 33) / letters,
            1 - distinct / np.maximum(n_words, 1), characters / np.maximum(n_words, 1) / 10, n_words < 4,
            _is(last, b".!?"), seen, np.bincount(line_of_word, short[words], len(starts)) / np.maximum(n_words, 1)], 1)[rows]

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_of_line, values, count).astype(np.int64)

        self.n_words, self.word_chars, self.n_symbols, self.n_dup_lines = map(
            per_text, (n_words, characters, symbols, seen))
        self.n_repeat_words = self._repeats(words, text_of_line[line_of_word])

    def _repeats(self, words: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Words of each text inside three-word windows that it has more than once."""
        covered = np.zeros(len(words), bool)
        inside = np.flatnonzero(text[2:] == text[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
        if len(inside):
            window, _ = _distinct(words[inside], words[inside + 1], words[inside + 2], text[inside])
            often = inside[np.bincount(window)[window] > 1]
            for step in range(3):
                covered[often + step] = True
        return np.bincount(text, covered, self.count).astype(np.int64)


# ---------------------------------------------------------------- the field

@dataclass
class LineField:
    """Weights of a linear-chain field with the labels boilerplate (0) and content (1)."""

    lines: np.ndarray  # per measure, in favour of content
    pairs: np.ndarray  # per label and next label

    def scores(self, measures: np.ndarray) -> np.ndarray:
        content = measures @ self.lines
        return np.stack([np.zeros_like(content), content], 1)


def _steps(texts: np.ndarray) -> list[np.ndarray]:
    """Line numbers by position: the first lines of all texts, the second lines, ... (texts ascend)."""
    _, firsts, sizes = np.unique(texts, return_index=True, return_counts=True)
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = firsts[order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    return [firsts[:n] + position for position, n in enumerate(alive)]


def viterbi(field: LineField, measures: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The best label sequence of every text, all texts advancing line by line together."""
    scores, steps = field.scores(measures), _steps(texts)
    came = np.zeros((len(texts), 2), np.int8)
    total = scores.copy()
    for before, now in zip(steps, steps[1:]):
        ways = total[before[:len(now)], :, None] + field.pairs
        came[now] = ways.argmax(1)
        total[now] += ways.max(1)
    labels = total.argmax(1)  # right for the last line of each text
    for before, now in reversed(list(zip(steps, steps[1:]))):
        labels[before[:len(now)]] = came[now, labels[now]]
    return labels


def train_field(measures: np.ndarray, texts: np.ndarray, labels: np.ndarray, rounds: int = 400,
                decay: float = 1e-4) -> LineField:
    """Fit the weights by gradient ascent on the likelihood of whole label sequences."""
    steps = _steps(texts)
    weights = np.zeros(measures.shape[1] + 4)
    slope, square = np.zeros_like(weights), np.zeros_like(weights)
    want = np.zeros((2, 2))
    for before, now in zip(steps, steps[1:]):
        np.add.at(want, (labels[before[:len(now)]], labels[now]), 1)
    for turn in range(1, rounds + 1):
        field = LineField(weights[:-4], weights[-4:].reshape(2, 2))
        scores = field.scores(measures)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for before, now in zip(steps, steps[1:]):
            ahead[now] += np.logaddexp.reduce(ahead[before[:len(now)], :, None] + field.pairs, axis=1)
        pairs = np.zeros((2, 2))
        for before, now in reversed(list(zip(steps, steps[1:]))):
            onward = field.pairs + (scores[now] + back[now])[:, None, :]
            back[before[:len(now)]] = np.logaddexp.reduce(onward, axis=2)
            joint = ahead[before[:len(now)], :, None] + onward
            joint -= np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True)
            pairs += np.exp(joint).sum(0)
        chance = ahead + back
        chance = np.exp(chance[:, 1] - np.logaddexp(chance[:, 0], chance[:, 1]))
        gradient = np.append(measures.T @ (labels - chance), (want - pairs).ravel()) / max(len(texts), 1) - decay * weights
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights = weights + 0.2 * slope / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return LineField(weights[:-4], weights[-4:].reshape(2, 2))


def fit_field(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Train on at most ``most`` labelled documents; without any, every line counts as content."""
    chosen = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality") \
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def measure(batches):
        for part in text_slices(batches, limit=SLICE_BYTES):
            found = Lines(part["text"])
            ids, quality = (part[c].to_numpy()[found.text] for c in ("doc_id", "quality"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.measures.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(quality.astype(np.int64)), lists],
                                             ["doc_id", "quality", "measures"])

    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_batches(training, measure, "doc_id long, quality long, measures array<double>").toArrow()
    if not rows.num_rows:
        return LineField(np.eye(1, len(FEATURES))[0], np.zeros((2, 2)))
    ids = rows["doc_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    measures = rows["measures"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    return train_field(measures[order], ids[order], rows["quality"].to_numpy()[order])


# ---------------------------------------------------------------- documents

def verdicts(texts: pa.Array, field: LineField, min_content: float) -> tuple[Lines, np.ndarray, np.ndarray, np.ndarray]:
    """The lines of some texts; and for each text whether the counts reject it, its content share, and whether it stays."""
    found = Lines(texts)
    content = viterbi(field, found.measures, found.text)
    size, inside = (np.bincount(found.text, w, found.count) for w in (found.sizes, found.sizes * content))
    share = np.divide(inside, size, out=np.full(found.count, np.nan), where=size > 0)
    failed = (found.n_words < MIN_WORDS) | (100 * found.n_repeat_words > MAX_REPEAT_PERCENT * found.n_words)
    return found, failed, share, ~failed & (share >= min_content)


def only_content(docs: DataFrame, field: LineField, min_content: float = MIN_CONTENT) -> DataFrame:
    """The rows whose text stays, with all their columns."""

    @F.arrow_udf(T.BooleanType())
    def stays(texts: pa.Array) -> pa.Array:
        parts = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], limit=SLICE_BYTES)
        return pa.array(np.concatenate([np.zeros(0, bool), *(verdicts(p["text"], field, min_content)[-1] for p in parts)]))

    importing(docs.sparkSession)
    return docs.filter(stays("text"))


def judge_lines(docs: DataFrame, field: LineField, min_content: float = MIN_CONTENT) -> DataFrame:
    """Counts, content share and verdict of every document.

    Columns: doc_id; n_words; word_chars (characters in words); n_symbols; n_dup_lines
    (lines with words that equal an earlier line); n_repeat_words (words in
    three-word windows that the text has more than once); base_failed (too few
    words or mostly repeated ones); kept; content_share (null without words). A null
    text has no words. Repeated rows and null ids stay.
    """

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        found, failed, share, kept = verdicts(rows["text"], field, min_content)
        counts = [found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words]
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"], *map(pa.array, counts), pa.array(failed), pa.array(kept),
             pa.array(share, from_pandas=True)],
            ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "content_share"])

    return map_text(docs.select("doc_id", "text"), work,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, content_share double", limit=SLICE_BYTES)


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents by their lines, with a field trained on the labelled ones."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    return judge_lines(docs, fit_field(docs, labels))
