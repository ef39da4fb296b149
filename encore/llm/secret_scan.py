"""Find credentials in texts with one automaton for all rules.

The rules are compiled together, so a text is read once however many there are.
Where this finds how a credential begins, the rule's own automaton marks all of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import arrays
from encore.llm.automata import BREAK, Automaton


class Rule(NamedTuple):
    """A match is one of `head` and the whole run of `tail` characters behind it.

    Matches are taken from left to right without overlap; those with less than `least` tail characters are then dropped.
    """

    kind: str
    head: bytes
    tail: bytes
    least: int
    flags: int = 0


#: Named values, cloud access keys and long hexadecimal numbers, then formats that services publish for their keys.
RULES = [
    Rule("assign", rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]""", b"[A-Za-z0-9+/_.=-]", 11, re.IGNORECASE),
    Rule("access", b"AKIA[A-Z0-9]", b"[A-Z0-9]", 13),
    Rule("hex", b"[0-9a-f]{16}", b"[0-9a-f]", 0),
    Rule("github", b"gh[pousr]_", b"[A-Za-z0-9]", 36),
    Rule("google", b"AIza", b"[A-Za-z0-9_-]", 35),
    Rule("slack", b"xox[abprs]-", b"[A-Za-z0-9-]", 10),
    Rule("stripe", b"[rs]k_live_", b"[A-Za-z0-9]", 24),
    Rule("jwt", b"eyJ", rb"[A-Za-z0-9_.-]", 40),
    Rule("private_key", b"-----BEGIN [A-Z ]*PRIVATE KEY-----", rb"[A-Za-z0-9+/=\x20\r\n]", 0),
]


class Scanner:
    """The heads of all rules as one automaton, and each rule as its own."""

    def __init__(self, rules: list[Rule]) -> None:
        self.kinds = [r.kind for r in rules]
        self.heads = Automaton([(r.head, r.flags) for r in rules], anywhere=True)
        self.each = [Automaton([(r.head + r.tail + b"*", r.flags), (r.head + r.tail + b"{%d,}" % r.least, r.flags)], anywhere=False) for r in rules]

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Columns row, start, rule, end of all findings, in this order; places count code points from the row's start."""
        text = np.insert(data, offsets[1:], BREAK)
        states = self.heads.states(text)
        hits = np.flatnonzero((self.heads.fits != 0)[states])
        idle = states == 0
        starts = np.flatnonzero(np.r_[True, idle[:-1]] & ~idle)  # where a match gets under way
        stretch = np.searchsorted(starts, hits, side="right")
        firsts = np.flatnonzero(np.diff(stretch, prepend=0))
        found, done, raw = [], [0] * len(self.each), text.tobytes() if len(hits) else b""
        for start, end, bits in zip(starts[stretch[firsts] - 1].tolist(), np.r_[hits[firsts[1:] - 1], hits[-1:]].tolist(),
                                    np.bitwise_or.reduceat(self.heads.fits[states[hits]], firsts).tolist() if len(hits) else []):
            for k, rule in enumerate(self.each):
                at = max(start, done[k])
                while bits >> k & 1 and at <= end:
                    after, fits = rule.longest(raw, at)
                    if fits & 2:
                        found.append((at, k, after))
                    at = done[k] = max(at + 1, after)
        if not found:
            return np.zeros((0, 4), np.int64)
        start, rule, end = np.array(sorted(found)).T
        rows = offsets + np.arange(len(offsets))  # where rows start now that a byte ends each
        row = np.searchsorted(rows, start, side="right") - 1
        places = np.unique(np.r_[0, rows[row], start, end])
        chars = np.r_[0, np.cumsum(np.add.reduceat((text & 0xC0) != 0x80, places, dtype=np.int64))]
        before, start, end = (chars[np.searchsorted(places, x)] for x in (rows[row], start, end))
        return np.stack([row, start - before, rule, end - before], 1)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, secrets array<struct<kind, start, end>>) for each row of `docs`.

    Places count code points, and `end` is behind the last one. Findings stand in the order of
    their start, then of `rules`; those of different rules may overlap. A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = shared.value
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                row, start, rule, end = scanner.spans(*arrays.text_bytes(part.column("text"))).T
                kinds = pa.array(scanner.kinds, pa.string()).take(pa.array(rule))
                spans = pa.StructArray.from_arrays([kinds, pa.array(start), pa.array(end)], names=["kind", "start", "end"])
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(ends), spans)], names=["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, secrets array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
