"""Quality rules that reject documents which repeat themselves.

Repetition coverage: the share of a document's word characters that lie inside
word n-grams or lines found more than once in it. Rolling 64-bit hashes of
several n-gram lengths find the repeats; a longer n-gram can only repeat where
all shorter ones do, so each length looks only at what the one before left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from dermatrix.llm import words

# Largest accepted share of word characters inside repeated n-grams, by n, the
# first occurrence included.
NGRAM_LIMITS = {5: 0.25, 7: 0.25, 10: 0.25}
# Largest accepted share of word characters inside repeated lines, first occurrence excluded.
LINE_LIMIT = 0.30
# Largest accepted number of markup symbols for each word.
SYMBOL_LIMIT = 0.1
MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

_COLUMNS = [
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("repeat_coverage", pa.float64()),
    ("line_coverage", pa.float64()),
    ("base_failed", pa.bool_()),
    ("kept", pa.bool_()),
]
VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_coverage double, line_coverage double, base_failed boolean, kept boolean"
)


def repeated(hashes: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(hashes), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _covered(places: np.ndarray, size: int, n: int) -> np.ndarray:
    """Words inside the windows of size words that begin at places."""
    change = np.zeros(n + 1, dtype=np.int64)
    change[places] += 1
    change[places + size] -= 1
    return np.cumsum(change[:-1]) > 0


def _coverages(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    places = None
    for size in NGRAM_LIMITS:
        grams = words.windows(hashes, size)
        places = np.arange(len(grams)) if places is None else places[places < len(grams)]
        places = places[repeated(grams[places])]
        yield size, _covered(places, size, len(hashes))


def _lines(data: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines that hold a word."""
    breaks = np.flatnonzero(data == 10)
    begin = np.union1d(offsets[:-1], breaks + 1)
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = end - (data[end - 1] == 10)
    holds = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    return begin[holds], end[holds]


def _measure(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    starts, ends = words.spans(data, offsets)
    hashes = words.span_hashes(data, starts, ends)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))
    chars = points[ends] - points[starts]
    symbols = np.append(0, np.cumsum(_SYMBOL[data], dtype=np.int64))[offsets]
    line_starts, line_ends = _lines(data, starts, offsets)
    line_hashes = words.span_hashes(data, line_starts, line_ends)
    char_sums = np.append(0, np.cumsum(chars))
    line_chars = char_sums[np.searchsorted(starts, line_ends)] - char_sums[np.searchsorted(starts, line_starts)]
    word_at, line_at = words.word_bounds(offsets, starts), np.searchsorted(line_starts, offsets)
    for k in range(len(offsets) - 1):
        a, b = word_at[k], word_at[k + 1]
        c, d = line_at[k], line_at[k + 1]
        n, total = int(b - a), int(char_sums[b] - char_sums[a])
        n_symbols = int(symbols[k + 1] - symbols[k])
        first = np.unique(line_hashes[c:d], return_index=True)[1] if d - c > 1 else np.arange(d - c)
        dup_lines = int(d - c) - len(first)
        dup_chars = int(line_chars[c:d].sum() - line_chars[c:d][first].sum())
        repeat_words, most, failed = 0, 0.0, False
        for size, inside in _coverages(hashes[a:b]):
            if size == WINDOW:
                repeat_words = int(inside.sum())
            if not inside.any():
                break
            share = float(chars[a:b][inside].sum()) / total
            most, failed = max(most, share), failed or share > NGRAM_LIMITS[size]
        base_failed = n < MIN_WORDS or 100 * repeat_words > MAX_REPEAT_PERCENT * n
        line_share = dup_chars / total if total else 0.0
        failed = failed or line_share > LINE_LIMIT or n_symbols > SYMBOL_LIMIT * n
        yield n, total, n_symbols, dup_lines, repeat_words, most, line_share, base_failed, not (base_failed or failed)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for _, _, data, offsets in words.text_slices(batch.column(batch.num_columns - 1)) for row in _measure(data, offsets)]
        found = list(zip(*rows)) if rows else [[] for _ in _COLUMNS]
        arrays = [pa.array(values, kind) for values, (_, kind) in zip(found, _COLUMNS)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=[*batch.schema.names[:-1], *(n for n, _ in _COLUMNS)])


@F.arrow_udf(BooleanType())
def passes_quality(text: pa.Array) -> pa.Array:
    """The verdict kept of judge_quality for a column of texts; other columns need not travel to Python."""
    return pa.array([row[-1] for _, _, data, offsets in words.text_slices(text) for row in _measure(data, offsets)], pa.bool_())


def judge_quality(docs: DataFrame, *carry: str) -> DataFrame:
    """Measures and verdict for each row of docs, with the columns named in carry (text may be one).

    Words are runs of characters outside space and U+0009 to U+000D. base_failed
    holds for fewer than 10 words, or over 20% of the words inside repeated
    5-word windows. kept also asks that repeated n-grams, repeated lines and
    markup symbols stay within this module's limits. Null or empty text has no
    words and fails. Repeated rows are judged one by one; other columns are ignored.
    """
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select(*carry, F.col("text").alias("judged_text")).mapInArrow(_judge, f"{schema}, {VERDICT_SCHEMA}")
