"""Exact byte-pair token counts for every prefix of a text.

The ids of a word's prefix are the ids of a shorter prefix plus one token, and
exactly one last token fits: the one that merging would not join with, or pull
apart from, the token before it. A dynamic programme over the positions of each
distinct word therefore gives the count at every prefix in one pass. A text's
counts add up from its words, so truncation and budget questions are answered by
lookup, without encoding again.

The vocabulary must be of the byte-level kind that keeps white space.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from silverline.llm.arrow_text import map_text
from silverline.llm.bpe import BLOCK_ROWS, byte_symbols, gather, merge_table, spans, string_bytes
from silverline.llm.word_codec import vocabulary_path
from silverline.session import table_path

VOCABULARY = "byte_bpe_50k.json"
TOKEN_BUDGET = 512
#: How byte-level vocabularies of this kind cut texts into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts are first cut at spaces, unless one stands between white space: that would change the words.
LOOSE = r"[\s\x0b\x1c-\x1f\x{85}\pZ] ([\s\x0b\x1c-\x1f\x{85}\pZ]|$)"
#: Their second letter alone would not be part of the word.
CONTRACTIONS = {"'re", "'ve", "'ll"}
PAIR_SLOTS = 1 << 23


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts before their spaces: the pieces, each text's picks of them, and picks per text."""
    loose = pc.match_substring_regex(texts, LOOSE)
    lists = pc.split_pattern(pc.if_else(loose, "", texts), " ")
    per_text = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(per_text) - per_text
    flat = lists.flatten()
    begins = pc.if_else(loose, texts, flat.take(pa.array(first)))  # no space stands before them
    flat = flat.dictionary_encode()
    picks = flat.indices.to_numpy().copy()
    picks[first] = len(flat.dictionary) + np.arange(len(texts))
    empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    return pa.concat_arrays([pc.binary_join_element_wise(empty, flat.dictionary, space), begins]), picks, per_text


class PrefixCounter:
    """Counts tokens of word prefixes by dynamic programming, and of texts by lookup."""

    def __init__(self, vocabulary: str):
        self.table = merge_table(vocabulary)
        values = {s: b for b, s in enumerate(byte_symbols())}
        tokens = [(bytes(values[c] for c in token), i) for token, i in self.table.ids.items()]
        tokens.sort()
        self.token_bytes = np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)
        sizes = np.array([len(t) for t, _ in tokens])
        ids = np.array([i for _, i in tokens])
        self.sizes, self.starts = np.zeros(self.table.size, np.int64), np.zeros(self.table.size, np.int64)
        self.sizes[ids], self.starts[ids] = sizes, np.cumsum(sizes) - sizes
        # A tree of all tokens: edges by state * 256 + byte, and the token that ends in each state.
        states: dict[bytes, int] = {b"": 0}
        edges = []
        for token, _ in tokens:
            for end in range(1, len(token) + 1):
                if token[:end] not in states:
                    states[token[:end]] = len(states)
                    edges.append((states[token[:end - 1]] * 256 + token[end - 1], states[token[:end]]))
        edges.sort()
        self.edges, self.targets = np.array(edges, np.int64).T.copy()
        self.ends = np.full(len(states), -1)
        self.ends[[states[t] for t, _ in tokens]] = ids
        self.known = np.full(PAIR_SLOTS, -1)  # (pair * 2 + fits) by hashed slot

    def fits(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of tokens as it is; a first token has -1 before it."""
        pairs = (before + 1) * self.table.size + token
        slots = (pairs * 0x9E3779B1 >> 20) % PAIR_SLOTS
        found = self.known[slots]
        new = np.flatnonzero(found >> 1 != pairs)
        if len(new):
            found[new] = self._test(pairs[new])
            self.known[slots[new]] = found[new]
        return found & 1 == 1

    def _test(self, pairs: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(pairs, return_inverse=True)
        before, token = np.divmod(distinct, self.table.size)
        before -= 1
        both = np.stack([before, token], 1).ravel()
        sizes = np.where(both < 0, 0, self.sizes[both])
        data = self.token_bytes[spans(self.starts[both], sizes)]
        sizes = sizes.reshape(-1, 2).sum(1)
        ids, counts = self.table.encode_bytes(data, np.cumsum(sizes) - sizes, sizes)
        ends = np.cumsum(counts)
        want = np.where(before < 0, 1, 2)
        ok = (counts == want) & (ids[ends - 1] == token)
        ok &= (before < 0) | (ids[np.maximum(ends - 2, 0)] == before)
        return (distinct * 2 + ok)[back]

    def word_prefixes(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For all words one after the other, the count at each byte; and the words' bytes."""
        data, ends = string_bytes(words)
        starts, sizes = ends[:-1], np.diff(ends)
        into = np.cumsum(sizes) - sizes
        out = np.zeros(sizes.sum(), np.int32)
        order = np.argsort(sizes, kind="stable")
        lengths, firsts = np.unique(sizes[order], return_index=True)
        for length, first, last in zip(lengths, firsts, [*firsts[1:], len(order)]):
            for at in range(first, last, BLOCK_ROWS):
                rows = order[at:min(at + BLOCK_ROWS, last)]
                columns = np.arange(length)
                out[into[rows][:, None] + columns] = self._block(data[starts[rows][:, None] + columns])
        return out, sizes

    def _block(self, raw: np.ndarray) -> np.ndarray:
        """The programme, for words of equal length at once."""
        rows, length = raw.shape
        last = np.full((rows, length + 1), -1)
        counts = np.zeros((rows, length + 1), np.int32)
        for start in range(length):
            live, states = np.arange(rows), np.zeros(rows, np.int64)
            for end in range(start, length):
                keys = states * 256 + raw[live, end]
                edge = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
                on = self.edges[edge] == keys
                live, states = live[on], self.targets[edge[on]]
                if not len(live):
                    break
                tokens = self.ends[states]
                whole = tokens >= 0
                at, tokens = live[whole], tokens[whole]
                good = self.fits(last[at, start], tokens)
                last[at[good], end + 1] = tokens[good]
                counts[at[good], end + 1] = counts[at[good], start] + 1
        return counts[:, 1:]

    def count(self, texts: pa.Array) -> "PrefixCounts":
        segments, owners, special = self.table.split_special(texts)
        pieces, picks, per_segment = split_pieces(segments)
        whole = pc.match_substring_regex(pieces, r"^ ?\pL+$").to_numpy(zero_copy_only=False)
        found = [[p] if one else WORDS.findall(p) for p, one in zip(pieces.to_pylist(), whole)]
        per_piece = np.fromiter(map(len, found), np.int64, len(found))
        words = pa.array(list(chain.from_iterable(found)), pa.large_string()).dictionary_encode()
        prefixes, sizes = self.word_prefixes(words.dictionary)
        firsts = np.cumsum(sizes) - sizes
        for contraction in CONTRACTIONS:
            row = pc.index(words.dictionary, contraction).as_py()
            if row >= 0:
                prefixes[firsts[row] + 1] = 2
        data, ends = string_bytes(words.dictionary)
        goes_on = np.append(data[ends[0] + 1:ends[-1]] & 0xC0 == 0x80, False)
        prefixes[goes_on[:len(prefixes)]] = 0  # no prefix ends inside a character
        picks, piece_words = gather(words.indices.to_numpy(), per_piece, picks)
        per_segment = np.diff(np.append(0, np.cumsum(piece_words))[np.append(0, np.cumsum(per_segment))])
        # A special token is one more word: one token that has its text's bytes.
        names = {i: len(name.encode()) for name, i in self.table.special.items()}
        extra = sorted(names)
        for i in extra:
            prefixes = np.append(prefixes, np.ones(names[i], np.int32))
        sizes = np.append(sizes, [names[i] for i in extra])
        numbered = np.array([len(words.dictionary) + extra.index(i) if i >= 0 else -1 for i in special])
        picks, per_text = self.table.join_special(picks, per_segment, owners, numbered, len(texts))
        return PrefixCounts(prefixes, sizes, picks, per_text)


class PrefixCounts:
    """Token counts at every prefix of some texts, kept as word numbers and the words' own counts."""

    def __init__(self, prefixes: np.ndarray, sizes: np.ndarray, words: np.ndarray, per_text: np.ndarray):
        self.prefixes, self.sizes, self.words = prefixes, sizes, words
        self.first = np.cumsum(sizes) - sizes
        self.text_ends = np.append(0, np.cumsum(per_text))
        whole = prefixes[self.first + sizes - 1] if len(sizes) else np.zeros(0, np.int32)
        self.tokens = np.append(0, np.cumsum(whole[words], dtype=np.int64))
        self.bytes = np.append(0, np.cumsum(sizes[words], dtype=np.int64))

    def totals(self) -> np.ndarray:
        """Tokens of each whole text."""
        return np.diff(self.tokens[self.text_ends])

    def at_every_character(self, text: int) -> np.ndarray:
        """The count of each prefix of one text, from one character to the whole text.

        Where white space leads a word and follows other white space, the count
        is that of the two apart.
        """
        begin, end = self.text_ends[text:text + 2]
        counts, sizes = gather(self.prefixes, self.sizes, self.words[begin:end])
        before = np.repeat(self.tokens[begin:end] - self.tokens[begin], sizes)
        return (counts + before)[counts > 0]

    def longest_within(self, budget: int) -> np.ndarray:
        """For each text, the bytes of its longest prefix that has at most ``budget`` tokens.

        The prefix ends with a word or between two characters of a word.
        """
        begins, ends = self.text_ends[:-1], self.text_ends[1:]
        allowed = self.tokens[begins] + budget
        word = np.minimum(np.searchsorted(self.tokens, allowed, "right") - 1, ends)
        return self.bytes[word] - self.bytes[begins] + self._within(word, ends, allowed)

    def _within(self, word: np.ndarray, ends: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Bytes of the next word that still fit, up to a prefix of it that is over the budget."""
        fit = np.zeros(len(word), np.int64)
        for row in np.flatnonzero(word < ends):
            number, left = self.words[word[row]], allowed[row] - self.tokens[word[row]]
            counts = self.prefixes[self.first[number]:self.first[number] + self.sizes[number]]
            ok = np.flatnonzero((counts > 0) & (counts <= left))  # no count stands inside a character
            fit[row] = ok[-1] + 1 if len(ok) else 0
        return fit


@lru_cache(maxsize=1)
def counter(vocabulary: str) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary: str, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Count every document's tokens and find where it would be cut to fit ``budget``.

    Columns: doc_id, n_bytes, n_tokens, over_limit, budget_bytes (of the longest
    prefix within the budget). Repeated rows and null ids stay; a null text
    counts as empty.
    """

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        counts = counter(vocabulary).count(rows["text"])
        totals = counts.totals()
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(np.diff(string_bytes(rows["text"])[1])), pa.array(totals),
             pa.array(totals > budget), pa.array(counts.longest_within(budget))],
            ["doc_id", "n_bytes", "n_tokens", "over_limit", "budget_bytes"])

    return map_text(docs.select("doc_id", "text"), work,
                    "doc_id long, n_bytes long, n_tokens long, over_limit boolean, budget_bytes long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, and which of them exceed the budget."""
    return token_counts(spark.read.parquet(table_path(sf_dir, "documents")), vocabulary_path(VOCABULARY))
