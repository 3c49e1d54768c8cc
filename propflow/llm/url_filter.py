"""Allow and block lists for URLs, held as a sorted array of 64-bit digests.

A rule is a host and the start of a path, like ``example.com/en/``; it fits the host and
all its subdomains when the URL's path starts with the rule's.  The longest fitting rule
decides.  The rules become one file: sorted xxhash keys, then the rule texts.  Tasks map
the file into memory, so workers of a machine share its pages.  The possible rules of all
URLs in a batch are looked up together by binary search, and each hit is confirmed against
the stored text, so equal digests of different rules do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.tables import shared_file

ALLOW, BLOCK = "allow", "block"
Digest = Callable[[bytes], int]


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): host in lower case (A-Z), both empty for a URL that is null or has no ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((k for k in map(rest.find, "?#") if k >= 0), default=len(rest))
    slash = rest.find("/", 0, end)
    host_end = end if slash < 0 else slash
    host = rest[:host_end].encode().translate(_LOWER).decode()
    return host, rest[host_end:end]


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def pack_rules(rules: Mapping[str, str], digest: Digest = xxhash.xxh64_intdigest) -> bytes:
    """The rule file: count, keys, text ends, block flags, texts; sorted by key."""
    rows = sorted((digest(rule.encode()), rule.encode(), verdict == BLOCK) for rule, verdict in rules.items())
    keys = np.array([r[0] for r in rows], "<u8")
    ends = np.cumsum([len(r[1]) for r in rows], dtype="<u8") if rows else np.empty(0, "<u8")
    flags = np.array([r[2] for r in rows], np.uint8)
    return b"".join([np.array([len(rows)], "<u8").tobytes(), keys.tobytes(), ends.tobytes(), flags.tobytes(),
                     *(r[1] for r in rows)])


class RuleFile:
    """A rule file mapped into memory."""

    def __init__(self, path: str, digest: Digest = xxhash.xxh64_intdigest):
        data = np.memmap(path, np.uint8, "r")
        count = int(data[:8].view("<u8")[0])
        self.keys = data[8 : 8 + 8 * count].view("<u8")
        self.ends = data[8 + 8 * count : 8 + 16 * count].view("<u8")
        self.flags = data[8 + 16 * count : 8 + 17 * count]
        self.texts = data[8 + 17 * count :]
        self.digest = digest

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """The index of each text among the rules, or -1."""
        found = np.full(len(wanted), -1)
        if not wanted or not len(self.keys):
            return found
        keys = np.array([self.digest(w) for w in wanted], np.uint64)
        first, last = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        for k in np.flatnonzero(first < last).tolist():
            for at in range(first[k], last[k]):
                start = int(self.ends[at - 1]) if at else 0
                if self.texts[start : int(self.ends[at])].tobytes() == wanted[k]:
                    found[k] = at
        return found


def _candidates(host: str, path: str, path_lengths: list[int]) -> list[bytes]:
    """Every rule text that would fit, for the path lengths that rules have; longest hosts first."""
    labels = host.split(".")
    hosts = [".".join(labels[k:]) for k in range(len(labels))]
    return [(h + path[:n]).encode() for h in hosts for n in path_lengths if n <= len(path)]


def _judge(file: str, path_lengths: list[int], default: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = RuleFile(SparkFiles.get(file))
        for batch in batches:
            parts = [split_url(u) for u in batch.column("url").to_pylist()]
            options = [_candidates(h, p, path_lengths) if h else [] for h, p in parts]
            found = rules.find([o for own in options for o in own]).tolist()
            texts, verdicts, at = [], [], 0
            for own in options:
                fits = [(len(o), -k, at + k) for k, o in enumerate(own) if found[at + k] >= 0]
                best = max(fits, default=None)
                texts.append(own[-best[1]].decode() if best else None)
                verdicts.append((BLOCK if rules.flags[found[best[2]]] else ALLOW) if best else default)
                at += len(own)
            hosts, paths = zip(*parts) if parts else ((), ())
            columns = [batch.column("page_id"), *(pa.array(c, pa.string()) for c in (hosts, paths, texts, verdicts))]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    return task


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = ALLOW) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url).

    ``rules`` maps rule texts to ``allow`` or ``block``.  Where no rule fits, ``rule`` is
    null and ``verdict`` is ``default``.
    """
    file = shared_file(pages.sparkSession, "url-rules", pack_rules(rules))
    path_lengths = sorted({len(rule) - len(rule.partition("/")[0]) for rule in rules}, reverse=True)
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        _judge(file, path_lengths, default), "page_id long, host string, path string, rule string, verdict string")
