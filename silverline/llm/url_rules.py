"""Block or allow web pages by rules on host and path.

Rule lists can be long, so they are kept as an index file: ascending 64-bit
digests of the rule strings, with the strings themselves beside them. Executors
memory-map the file, probe it with binary search for all urls of a batch at
once, and compare the stored string, so that equal digests of different strings
do no harm.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from silverline.llm.arrow_text import map_text, share_file, shared_file
from silverline.session import table_path

#: (rule, verdict): a host with its subdomains, and the beginning of the path.
RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]
#: The verdict where no rule fits.
DEFAULT_VERDICT = "allow"

#: Everything up to the first "://", then host and path; query and fragment are left out.
URL = r"(?s)^.*?://(?P<host>[^/?#]*)(?P<path>[^?#]*)"


def index_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The index file of some rules.

    Layout in 64-bit integers: numbers of rules and of distinct path lengths,
    ascending digests, ends of the rule strings, 1 for each rule that blocks,
    the path lengths in characters; then the strings' bytes. Later rules replace
    earlier ones of the same string.
    """
    verdicts = dict(rules)
    order = sorted(verdicts, key=lambda r: (xxhash.xxh64_intdigest(r.encode()), r))
    digests = np.array([xxhash.xxh64_intdigest(r.encode()) for r in order], np.uint64)
    texts = [r.encode() for r in order]
    lengths = sorted({len(r) - r.index("/") for r in order}, reverse=True)
    head = np.array([len(order), len(lengths)], np.int64)
    ends = np.cumsum([len(t) for t in texts]).astype(np.int64)
    blocks = np.array([verdicts[r] == "block" for r in order], np.int64)
    parts = [head, digests, ends, blocks, np.array(lengths, np.int64)]
    return b"".join([*(p.tobytes() for p in parts), *texts])


class RuleIndex:
    """An index file of rules, read in place."""

    def __init__(self, data: np.ndarray):
        count, lengths = (int(x) for x in data[:16].view(np.int64))
        cuts = 16 + 8 * np.cumsum([0, count, count, count, lengths])
        self.digests = data[cuts[0]:cuts[1]].view(np.uint64)
        self.ends, self.blocks, self.path_lengths = (data[a:b].view(np.int64) for a, b in zip(cuts[1:], cuts[2:]))
        self.texts = data[cuts[-1]:]

    def text(self, rule: int) -> bytes:
        return self.texts[self.ends[rule - 1] if rule else 0:self.ends[rule]].tobytes()

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Each key's rule number, or -1."""
        found = np.full(len(keys), -1)
        if not len(self.digests) or not keys:
            return found
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, digests)
        rows = np.arange(len(keys))
        while len(rows):  # once more for each further rule of the same digest
            hit = (at < len(self.digests)) & (self.digests[np.minimum(at, len(self.digests) - 1)] == digests[rows])
            rows, at = rows[hit], at[hit]
            same = np.array([self.text(rule) == keys[row] for rule, row in zip(at, rows)], bool)
            found[rows[same]] = at[same]
            rows, at = rows[~same], at[~same] + 1
        return found

    def match(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """The longest rule that fits each url, or -1."""
        keys, owners = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            ends = [path[:n] for n in self.path_lengths if n <= len(path)]
            while ends and host:
                keys += [(host + end).encode() for end in ends]
                owners += [row] * len(ends)
                host = host.partition(".")[2]
        found = self.find(keys)
        best = np.full(len(hosts), -1)
        hits = np.flatnonzero(found >= 0)
        hits = hits[np.argsort([len(keys[h]) for h in hits], kind="stable")] if len(hits) else hits
        best[np.array(owners, np.int64)[hits]] = found[hits]  # the longest is written last
        return best


@lru_cache(maxsize=2)
def mapped_rules(name: str) -> RuleIndex:
    return RuleIndex(np.memmap(shared_file(name), np.uint8, "r"))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = DEFAULT_VERDICT) -> DataFrame:
    """Give every page its host, path, the rule that decides, and the verdict.

    The host is lower-cased (A to Z only). A url that is null or has no "://"
    has an empty host and path; it fits no rule and gets the default verdict.
    """
    name = share_file(pages.sparkSession, index_rules(rules), "rules")

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        index = mapped_rules(name)
        parts = pc.extract_regex(rows["url"], URL)
        host = pc.ascii_lower(pc.struct_field(parts, "host").fill_null(""))
        path = pc.struct_field(parts, "path").fill_null("")
        best = index.match(host.to_pylist(), path.to_pylist())
        rule = [index.text(b).decode() if b >= 0 else None for b in best]
        verdict = [default if b < 0 else "block" if index.blocks[b] else "allow" for b in best]
        return pa.RecordBatch.from_arrays(
            [rows["page_id"], host, path, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
            ["page_id", "host", "path", "rule", "verdict"])

    return map_text(pages.select("page_id", "url"), work,
                    "page_id long, host string, path string, rule string, verdict string", column="url")


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the url of every crawled page by the standing rules."""
    return judge_urls(spark.read.parquet(table_path(sf_dir, "pages")), RULES)
