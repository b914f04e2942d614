"""Allowing and blocking web pages by wildcard rules on their addresses.

A rule is written ``host/path``, with ``*`` for any run of characters (within the
host, or anywhere in the path).  It fits its host and all subdomains, and all
addresses whose path starts with the rule's.

All rules run at once as one bit-parallel automaton: each character of a rule is a
bit, packed into as many 64-bit words as the rules need, and every character of an
address moves all of them with a shift and a mask (Shift-And).  A ``*`` is a bit that
stays set.  The automaton reads many addresses side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Addresses that fit ``glob`` get ``verdict`` (allow or block)."""
    glob: str
    verdict: str


#: Which parts of the web the corpus takes pages from.
SITES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"), Rule("com/fr/", "allow"), Rule("com/de/", "block"))
#: For pages that no rule above speaks of: hosts that sell or track, and pages without text of their own.
COMMON = (Rule("*-pills.*/", "block"), Rule("*-bets.*/", "block"), Rule("*casino*/", "block"), Rule("ads-*/", "block"),
          Rule("*/*login", "block"), Rule("*/*/cart/", "block"), Rule("*/cgi-bin/", "block"))


class Automaton:
    """Finds, for many addresses at once, the longest of several globs that fits each."""

    def __init__(self, globs: Sequence[str]):
        self.globs = list(globs)
        words = 1 + sum(len(glob.encode()) + 2 for glob in self.globs) // 64
        #: For each byte, the bits that it lets move on, and those that it lets stay.
        self.moves, self.stays = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        self.start, self.ends, at = np.zeros(words, np.uint64), [], 0
        for glob in self.globs:
            self._set(self.start, at)
            for text, covered in self._parts(glob):
                for byte in text:
                    if byte == ord("*"):
                        for stay in covered:
                            self._set(self.stays[stay], at)
                    else:
                        at += 1
                        self._set(self.moves[byte], at)
            self.ends.append(at)
            at += 1

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << (bit % 64))

    @staticmethod
    def _parts(glob: str) -> tuple[tuple[bytes, list[int]], tuple[bytes, list[int]]]:
        """Host and path of a glob, open to subdomains and longer paths, each with the bytes that its ``*`` covers."""
        host, slash, path = glob.encode().partition(b"/")
        anything = list(range(256))
        return (b"*." + host, [x for x in anything if x != ord("/")]), (slash + path + b"*", anything)

    def longest(self, texts: pa.Array) -> np.ndarray:
        """The number of the longest glob that fits each text, or -1.  Texts are ``.host/path``."""
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts, lengths = offsets[:-1][order], np.diff(offsets)[order]
        state = np.tile(self.start, (len(texts), 1))
        for step in range(lengths[0] if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -step, side="left"))
            byte, now = data[starts[:n] + step], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.moves[byte]) | (now & self.stays[byte])
        found = np.full(len(texts), -1)
        for i in sorted(range(len(self.globs)), key=lambda i: len(self.globs[i])):
            found[order[(state[:, self.ends[i] // 64] >> np.uint64(self.ends[i] % 64)) & np.uint64(1) == 1]] = i
        return found


def _judge(rules: Sequence[Rule], common: Sequence[Rule]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pick(values: list[str], found: np.ndarray) -> pa.Array:
        return pa.array(values, pa.string()).take(pa.array(found, mask=found < 0))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = Automaton([r.glob for r in rules]), Automaton([r.glob for r in common])
        for batch in batches:
            dots = pa.array(["."]).take(pa.array(np.zeros(batch.num_rows, np.int64)))
            address = pc.binary_join_element_wise(dots, batch["host"], batch["path"], "")
            own, other = first.longest(address), second.longest(address)
            verdict = pc.coalesce(pick([r.verdict for r in rules], own), pick([r.verdict for r in common], other), "allow")
            yield pa.record_batch({"page_id": batch["page_id"], "host": batch["host"], "path": batch["path"],
                                   "rule": pick([r.glob for r in rules], own), "verdict": verdict,
                                   "common_rule": pick([r.glob for r in common], other)})
    return judge


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = SITES, common: Sequence[Rule] = COMMON) -> DataFrame:
    """What the rules say of every page, by its column url.

    One row for each input row: page_id, host (A-Z in lower case), path, rule (the
    longest of ``rules`` that fits, else null), verdict (allow or block: that of the
    rule, else that of the longest of the ``common`` rules that fits, else allow) and
    common_rule (the latter rule).  The path ends before ``?`` and ``#``.

    An address that is missing or has no ``://`` has an empty host and path.  Repeated
    rows are judged alike.  Of equally long rules the last one counts.  The work grows
    with the length of an address, however long it is.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    split = pages.select("page_id", rest.alias("rest")).select("page_id", "rest", F.regexp_extract("rest", "^[^/?#]*", 0).alias("host"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = split.select("page_id", F.translate("host", upper, lower).alias("host"),
                         F.regexp_extract(F.expr("substr(rest, length(host) + 1)"), "^[^?#]*", 0).alias("path"))
    return split.mapInArrow(_judge(rules, common), f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string, common_rule string")


def judged_pages(spark: SparkSession, source: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table in ``source``."""
    return judge_pages(spark.read.parquet(f"{source}/pages.parquet"))
