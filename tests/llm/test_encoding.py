"""Encoders against the tokenizers library, and round trips of their files."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silverline.llm import prefix_counts, token_files, word_codec
from silverline.llm.bpe import merge_table
from tests.llm.conftest import ODD_TEXTS, words

TEXTS = [*ODD_TEXTS, *(words(i, 60) for i in range(12)), words(3, 60), None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id here", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def library(vocabulary_folder):
    return Tokenizer.from_file(os.path.join(vocabulary_folder, word_codec.VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary(vocabulary_folder):
    return word_codec.vocabulary_path(word_codec.VOCABULARY, vocabulary_folder)


def test_merges_match_the_library_for_short_and_long_words(vocabulary, library):
    found = ["hello", "a" * 300, "antidisestablishmentarianism", "abcdefgh" * 40, "q"]
    ids, counts = merge_table(vocabulary).encode(pa.array(found))
    ends = np.cumsum(counts)
    for word, end, count in zip(found, ends, counts):
        assert ids[end - count:end].tolist() == library.encode(word, add_special_tokens=False).ids


def test_lexicon_finds_its_words_and_no_others(vocabulary):
    listed = sorted({w.encode() for w in words(1, 500).split()} | {b"a", b"ab", b"abc", b"zbc"})
    ids, counts = merge_table(vocabulary).encode(pa.array(listed, pa.large_binary()))
    lexicon = word_codec.Lexicon(word_codec.compile_lexicon(listed, ids, counts))
    tried = [*listed, b"", b"abcd", b"zzz"]
    sizes = np.array([len(t) for t in tried])
    places = lexicon.find(np.frombuffer(b"".join(tried), np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert places.tolist() == [*range(len(listed)), -1, -1, -1]
    assert len(lexicon.keys) < sizes.sum()


def test_round_trip_matches_the_library(docs, vocabulary, library):
    for lexicon in (None, word_codec.build_lexicon(docs, vocabulary)):
        found = {r.doc_id: r for r in word_codec.round_trip(docs, vocabulary, lexicon).collect()}
        assert len(found) == len(TEXTS) + 1
        for i, text in enumerate(TEXTS):
            ids = library.encode(text or "", add_special_tokens=False).ids
            decoded = library.decode(ids, skip_special_tokens=False)
            assert found[i].n_tokens == len(ids)
            assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
            assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_encoded_column_decodes_to_the_tokens(docs, vocabulary, library):
    found = word_codec.encoded(docs, vocabulary).withColumn("back", word_codec.decoded("token_ids", vocabulary))
    assert found.columns == ["doc_id", "text", "ids", "token_ids", "back"]
    for row in found.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_counts_at_every_prefix_match_the_library(vocabulary_folder):
    path = word_codec.vocabulary_path(prefix_counts.VOCABULARY, vocabulary_folder)
    library = Tokenizer.from_file(path)
    texts = [t for t in TEXTS if t is not None]
    counts = prefix_counts.PrefixCounter(path).count(pa.array(texts, pa.large_string()))

    def size(text: str) -> int:
        return len(library.encode(text, add_special_tokens=False).ids)

    cuts = counts.longest_within(5).tolist()
    for i, text in enumerate(texts):
        assert counts.totals()[i] == size(text)
        if "<|" in text:
            continue
        prefixes = [size(text[:end]) for end in range(1, min(len(text), 120) + 1)]
        assert counts.at_every_character(i).tolist()[:120] == prefixes
        assert size(text.encode()[:cuts[i]].decode()) <= 5


def test_token_counts_of_documents(docs, vocabulary_folder):
    path = word_codec.vocabulary_path(prefix_counts.VOCABULARY, vocabulary_folder)
    found = {r.doc_id: r for r in prefix_counts.token_counts(docs, path, budget=20).collect()}
    assert found[len(TEXTS) - 1].n_tokens == 0 and not found[len(TEXTS) - 1].over_limit
    for i, text in enumerate(TEXTS):
        assert found[i].n_bytes == len((text or "").encode())
        assert found[i].over_limit == (found[i].n_tokens > 20)
        assert found[i].over_limit or found[i].budget_bytes == found[i].n_bytes


def test_token_files_give_back_every_id_in_order(spark, docs, vocabulary, library, tmp_path):
    token_files.write_tokens(docs, vocabulary, str(tmp_path / "tokens"))
    found = token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()
    start = 0
    for row in sorted(found, key=lambda r: -1 if r.doc_id is None else r.doc_id):
        text = "no id here" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert row.start == start
        start += len(row.ids) // 4


def test_damaged_token_files_are_noticed(spark, docs, vocabulary, tmp_path):
    folder = tmp_path / "tokens"
    token_files.write_tokens(docs, vocabulary, str(folder))
    blocks = spark.read.parquet(f"{folder}/blocks")
    damaged = blocks.withColumn("checksums", F.transform("checksums", lambda c: c + 1))
    damaged.write.parquet(str(tmp_path / "damaged/blocks"))
    spark.read.parquet(f"{folder}/frequencies").write.parquet(str(tmp_path / "damaged/frequencies"))
    with pytest.raises(Exception, match="checksum"):
        token_files.read_tokens(spark, str(tmp_path / "damaged")).collect()


def test_range_code_round_trip_over_block_borders():
    random = np.random.default_rng(0)
    counts = np.array([1, 2, 4096, 4097, 9000, 5])
    ids = random.zipf(1.3, counts.sum()) % 50000
    frequencies = token_files.scaled_frequencies(np.bincount(ids, minlength=50000))
    assert frequencies.sum() == 1 << token_files.SCALE_BITS
    code, sizes = token_files.RangeCode(frequencies), token_files.RangeCode.blocks(counts)
    assert sizes.tolist() == [1, 2, 4096, 4096, 1, 4096, 4096, 808, 5]
    states, stream, stream_words = code.encode(ids, sizes)
    assert (code.decode(states, stream, stream_words, sizes) == ids).all()
    assert stream.nbytes < 2 * len(ids)


def test_empty_tables(spark, vocabulary, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert word_codec.round_trip(none, vocabulary, word_codec.build_lexicon(none, vocabulary)).count() == 0
    token_files.write_tokens(none, vocabulary, str(tmp_path / "tokens"))
    assert token_files.read_tokens(spark, str(tmp_path / "tokens")).count() == 0
