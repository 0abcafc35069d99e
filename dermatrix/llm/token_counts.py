"""Count the tokens that each section of a document takes.

A document is encoded once, as a whole, so counts match what training will see.
Each token's place in the text follows from the byte lengths of the tokens before
it. Token spans are then joined with section spans. A token that crosses a
boundary goes by an explicit rule: "most" gives it to the section that holds
most of its bytes, the earlier one if equal; "first" to the section where it starts.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"""
# A run of white space too long for the pattern's look-ahead. The pattern leaves a run's last character to
# the word behind it, so a text may be cut there.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}+")


class SpanEncoder:
    """Encodes text with a tiktoken rank file and knows each token's length in bytes."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("spans", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.bytes[rank] = len(token)

    def token_ends(self, text: str) -> np.ndarray:
        """The byte position after each token of text."""
        cuts = [0, *(run.end() - 1 for run in LONG_SPACE.finditer(text) if run.end() < len(text)), len(text)]
        ids = [self.encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:])]
        return np.cumsum(self.bytes[np.concatenate(ids)])


def count_by_section(ends: np.ndarray, starts: np.ndarray, stops: np.ndarray, rule: str = "most") -> np.ndarray:
    """Tokens of each section, given in order and disjoint as byte spans; the last number counts tokens outside all."""
    begins = np.append(0, ends[:-1])
    first = np.searchsorted(stops, begins, side="right")
    last = np.searchsorted(starts, ends, side="left") - 1
    crossing = np.flatnonzero(last > first) if rule == "most" else np.zeros(0, np.int64)
    if rule == "first":
        inside = (first < len(starts)) & (np.append(starts, ends[-1:] + 1)[np.minimum(first, len(starts))] <= begins)
    else:
        inside = last >= first
    owner = np.where(inside, first, len(starts))
    for k in crossing:
        held = range(first[k], last[k] + 1)
        owner[k] = max(held, key=lambda s: (min(ends[k], stops[s]) - max(begins[k], starts[s]), -s))
    return np.bincount(owner, minlength=len(starts) + 1)


def line_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of a text's lines, each with its line break."""
    stops = np.flatnonzero(data == 10) + 1
    if len(data) and (not len(stops) or stops[-1] < len(data)):
        stops = np.append(stops, len(data))
    return np.append(0, stops[:-1])[: len(stops)], stops


_encoders: dict[str, SpanEncoder] = {}


def _counts(path: str, rule: str, given: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = SpanEncoder(path)
        encoder = _encoders[path]
        for batch in batches:
            rows, sections, begins, stops, counts = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # bytes where characters start
                if given:
                    spans = batch.column(2)[row].as_py() or []
                    places = np.array([(s["start"], s["end"]) for s in spans], dtype=np.int64).reshape(-1, 2)
                    start, stop = at[np.clip(places, 0, len(at) - 1)].T
                else:
                    start, stop = line_spans(data)
                ends = encoder.token_ends(text) if text else np.zeros(0, np.int64)
                found = count_by_section(ends, start, stop, rule) if len(ends) else np.zeros(len(start) + 1, np.int64)
                shown = len(start) + bool(found[-1])
                rows += [row] * shown
                sections += [*range(len(start)), None][:shown]
                begins += [*np.searchsorted(at, start).tolist(), None][:shown]
                stops += [*np.searchsorted(at, stop).tolist(), None][:shown]
                counts += found.tolist()[:shown]
            columns = [pa.array(c, pa.int64()) for c in (sections, begins, stops, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names=["doc_id", "section", "start", "end", "n_tokens"])

    return run


def section_tokens(docs: DataFrame, rank_file: str, rule: str = "most", sections: str | None = None) -> DataFrame:
    """Tokens in each section of docs(doc_id, text), one row per section in order.

    sections names a column array<struct<start, end>> of disjoint character
    spans in order; without it, a text's lines are its sections, each with its
    line break. rank_file is a byte-level vocabulary that every worker can read.
    rule is "most" or "first", as this module explains.

    Returns doc_id, section (from 0), start and end in characters, and n_tokens.
    Tokens outside all sections are counted in a row with a null section. A null
    or empty text has no lines and no tokens. Repeated rows are counted each. Texts
    of any length are encoded whole; other columns are ignored.
    """
    if rule not in ("most", "first"):
        raise ValueError(f"unknown rule {rule!r}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", *([sections] if sections else []))
    return rows.mapInArrow(_counts(rank_file, rule, sections is not None), f"doc_id {kind}, section long, start long, end long, n_tokens long")
