"""Encode texts into byte-pair ids through an automaton of frequent words, and decode them.

Most word occurrences in a corpus are of few distinct words. Those words are
compiled into a minimal acyclic transducer: words share prefixes and suffixes,
and the outputs along a word's path add up to the position of its id list. The
transducer is one flat file that every executor memory-maps. Words outside it
are merged exactly, so the ids never depend on what the lexicon holds.

The vocabulary must be of the kind that lower-cases, drops white space and marks
word ends.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.arrow_text import importing, map_text, share_file, shared_file
from silverline.llm.bpe import MergeTable, gather, merge_table, string_bytes
from silverline.session import table_path

VOCABULARY = "word_bpe_49k.json"
#: The lexicon's words together have at most this many bytes, whatever the corpus size.
LEXICON_BYTES = 1 << 21


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# ---------------------------------------------------------------- transducer

def compile_lexicon(words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compile sorted distinct words and their id lists into one flat integer array.

    Layout: numbers of edges, states and words; then per edge its key (state *
    256 + byte, ascending), target and output; per state whether a word ends
    there; per word the end of its id list; the id lists.
    """
    register: dict[tuple, int] = {}
    accepted: list[int] = []  # words accepted from each state
    nodes: list[tuple] = []

    def freeze(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, *edges)
        if key not in register:
            register[key] = len(nodes)
            nodes.append(key)
            accepted.append(final + sum(accepted[t] for _, t in edges))
        return register[key]

    path: list[list] = [[False, []]]  # open states along the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(final, edges)))

    for word in words:
        common = len(os.path.commonprefix([last, word]))
        close(common)
        path += [[False, []] for _ in word[common:]]
        path[-1][0] = True
        last = word
    close(0)
    root = freeze(*path[0])
    order = [root, *(s for s in range(len(nodes)) if s != root)]  # the root becomes state 0
    number = {s: i for i, s in enumerate(order)}
    edges = []
    for state in order:
        final, *out = nodes[state]
        skipped = int(final)
        for byte, target in out:
            edges.append((number[state] * 256 + byte, number[target], skipped))
            skipped += accepted[target]
    return np.concatenate([
        np.array([len(edges), len(nodes), len(words)]),
        np.array(edges, np.int64).reshape(-1, 3).T.ravel(),
        np.array([nodes[s][0] for s in order], np.int64), np.cumsum(counts), ids]).astype(np.int64)


class Lexicon:
    """A compiled lexicon, read in place."""

    def __init__(self, flat: np.ndarray):
        edges, states, words = (int(x) for x in flat[:3])
        cuts = np.cumsum([3, edges, edges, edges, states, words])
        self.keys, self.targets, self.outputs, self.final, self.ends = (
            flat[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = flat[cuts[-1]:]

    def find(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each word's position in the lexicon, or -1; all words advance together."""
        found = np.full(len(sizes), -1)
        rows, at = np.arange(len(sizes)), 0
        states, outputs = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        while len(rows) and len(self.keys):
            ended = sizes[rows] == at
            ok = ended & (self.final[states] == 1)
            found[rows[ok]] = outputs[ok]
            rows, states, outputs = rows[~ended], states[~ended], outputs[~ended]
            keys = states * 256 + data[starts[rows] + at]
            edge = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            live = self.keys[edge] == keys
            rows, edge = rows[live], edge[live]
            states, outputs = self.targets[edge], outputs[live] + self.outputs[edge]
            at += 1
        return found


@lru_cache(maxsize=2)
def mapped_lexicon(name: str) -> Lexicon:
    return Lexicon(np.memmap(shared_file(name), np.int64, "r"))


def build_lexicon(docs: DataFrame, vocabulary: str, text: str = "text",
                  max_bytes: int = LEXICON_BYTES) -> str:
    """Count the words of all documents, compile the frequent ones and share the file.

    A word is frequent if it occurs at least (bytes of text / ``max_bytes``)
    times. Such words cannot have more than ``max_bytes`` bytes together, so
    what reaches the driver is bounded for any corpus.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    often = words.groupBy("word").count().filter(F.col("count") >= max(2, -(-total // max_bytes)))
    table = merge_table(vocabulary)
    found = sorted(r.word.encode() for r in often.select("word").toLocalIterator())
    ids, counts = table.encode(pa.array(found, pa.large_binary()))
    return share_file(docs.sparkSession, compile_lexicon(found, ids, counts).tobytes(), "lexicon")


# ---------------------------------------------------------------- encoding

class WordCodec:
    """Encodes Arrow arrays of texts and decodes ids."""

    def __init__(self, vocabulary: str, lexicon: Lexicon | None = None):
        with open(vocabulary, encoding="utf-8") as file:
            spec = json.load(file)
        self.table: MergeTable = merge_table(vocabulary)
        self.lexicon = lexicon
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern + r"|\n")
        self.tokens = pa.array(self.table.token_strings(), pa.string())
        self.decimals = pa.array(map(str, range(self.table.size)), pa.string())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each text."""
        segments, owners, special = self.table.split_special(texts)
        ids, counts = self._encode_plain(segments)
        return self.table.join_special(ids, counts, owners, special, len(texts))

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = pc.ascii_split_whitespace(texts)
        per_text = pc.list_value_length(chunks).to_numpy(zero_copy_only=False)
        chunks = chunks.flatten().dictionary_encode()
        # White space never joins what stands beside it, so each distinct chunk is encoded once.
        ids, per_chunk = self._encode_chunks(chunks.dictionary.to_pylist())
        ids, chunk_ids = gather(ids, per_chunk, chunks.indices.to_numpy())
        return ids, np.diff(np.append(0, np.cumsum(chunk_ids))[np.append(0, np.cumsum(per_text))])

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, which hold no white space, and the number of ids of each chunk."""
        joined = unicodedata.normalize("NFC", "\n".join([*chunks, ""]))
        words = pa.array(self.words.findall(joined.replace("Σ", "σ").lower()), pa.large_string()).dictionary_encode()
        picks, distinct = words.indices.to_numpy(), words.dictionary
        line_end = pc.index(distinct, "\n").as_py()
        ends = np.flatnonzero(picks == line_end)
        sizes = np.diff(ends, prepend=-1) - 1
        ids, counts = self._encode_distinct(distinct)
        ids, word_ids = gather(ids, counts, picks[picks != line_end])
        return ids, np.diff(np.append(0, np.cumsum(word_ids))[np.append(0, np.cumsum(sizes))])

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, ends = string_bytes(words)
        starts, sizes = ends[:-1], np.diff(ends)
        if self.lexicon is None:
            return self.table.encode_bytes(data, starts, sizes)
        known = self.lexicon.find(data, starts, sizes)
        new = np.flatnonzero(known < 0)
        ids, counts = self.table.encode_bytes(data, starts[new], sizes[new])
        # The lexicon's lists and the newly merged ones, read as one list of lists.
        listed = np.diff(self.lexicon.ends, prepend=0)
        picks = known.copy()
        picks[new] = len(listed) + np.arange(len(new))
        return gather(np.concatenate([self.lexicon.ids, ids]), np.concatenate([listed, counts]), picks)

    def _join(self, strings: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, strings.take(pa.array(ids)))
        return pc.binary_join(lists, " ")

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that id lists stand for: tokens as the vocabulary writes them, joined by spaces."""
        return self._join(self.tokens, ids, counts)

    def listing(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Id lists as decimal numbers joined by spaces."""
        return self._join(self.decimals, ids, counts)


@lru_cache(maxsize=2)
def codec(vocabulary: str, lexicon: str | None = None) -> WordCodec:
    return WordCodec(vocabulary, mapped_lexicon(lexicon) if lexicon else None)


def encoded(docs: DataFrame, vocabulary: str, lexicon: str | None = None, text: str = "text",
            ids: str = "token_ids") -> DataFrame:
    """Add each row's ids as an integer array column; a null text has none.

    All other columns stay; a column that is already named ``ids`` is replaced.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        flat, counts = codec(vocabulary, lexicon).encode(texts.cast(pa.large_string()).fill_null(""))
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(flat, pa.int32()))

    importing(docs.sparkSession)
    return docs.withColumn(ids, encode(F.col(text)))


def decoded(ids: Column | str, vocabulary: str) -> Column:
    """The text of an id array column, as the vocabulary's tokens joined by spaces."""

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        counts = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        return codec(vocabulary).decode(lists.flatten().to_numpy(), counts).cast(pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, vocabulary: str, lexicon: str | None) -> DataFrame:
    """Encode and decode every document; digests of both sides identify the results.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces),
    decoded_sha256 (of the decoded text). Repeated rows and null ids stay as
    they are; a null text counts as empty.
    """

    def digests(values: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(v).hexdigest() for v in values.cast(pa.large_binary()).to_pylist()], pa.string())

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        use = codec(vocabulary, lexicon)
        ids, counts = use.encode(rows["text"])
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(counts, pa.int64()), digests(use.listing(ids, counts)),
             digests(use.decode(ids, counts))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_text(docs.select("doc_id", "text"), work,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents with a lexicon of the corpus's own frequent words."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    vocabulary = vocabulary_path(VOCABULARY)
    return round_trip(docs, vocabulary, build_lexicon(docs, vocabulary))
