"""Find benchmark items inside documents.

Items are short and documents long, so plain similarity says little; what
counts is containment, the share of an item's word shingles that a document
holds. Items are partitioned by size. In each partition an item keeps its
smallest shingle hashes, a MinHash sketch just long enough for the partition's
largest item that a document holding the wanted share of the item must hold one
of them. Documents look up their shingles in these sketches, and each hit is
verified by counting the item's shingles in the document. So no item is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dermatrix.llm import words
from dermatrix.llm.scratch import stored

SHINGLE = 5
PERCENT = 80
BLOCK_SHINGLES = 4_000_000
_FILTER_BITS = 22

_LEAKS = "array<struct<item_id: bigint, shared: bigint, item_shingles: bigint>>"
_LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("shared", pa.int64()), ("item_shingles", pa.int64())]))


class ItemIndex:
    """Sketches and full shingle sets of a block of items."""

    def __init__(self, items: list[tuple[int, int, np.ndarray]], percent: int):
        self.items, self.percent = [(item, found) for item, _, found in items], percent
        self.sizes = sorted({size for _, size, _ in items})
        keys, owners = [], []
        for k, (_, _, found) in enumerate(items):
            largest = (1 << len(found).bit_length()) - 1  # of the item's size partition
            length = largest - math.ceil(percent * largest / 100) + 1
            keys.append(found[np.argsort(words.mix(found))[: length]])
            owners.append(np.full(len(keys[-1]), k))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def leaks(self, hashes: np.ndarray) -> list[dict]:
        """The items of which one text's words hold enough."""
        grams = np.concatenate([words.windows(hashes, size) for size in self.sizes])
        hits = np.unique(grams[self.maybe[grams >> np.uint64(64 - _FILTER_BITS)]])
        low, high = np.searchsorted(self.keys, hits), np.searchsorted(self.keys, hits, side="right")
        owners = {int(k) for a, b in zip(low, high) for k in self.owners[a:b]}
        if not owners:
            return []
        grams = np.unique(grams)
        out = []
        for k in sorted(owners):
            item, wanted = self.items[k]
            at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
            shared = int((grams[at] == wanted).sum())
            if 100 * shared >= self.percent * len(wanted):
                out.append({"item_id": item, "shared": shared, "item_shingles": len(wanted)})
        return out


def _text_words(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in words.text_slices(column):
        starts, ends = words.spans(data, offsets)
        hashes = words.span_hashes(data, starts, ends, fold_case=True)
        at = words.word_bounds(offsets, starts)
        for k in range(len(offsets) - 1):
            yield hashes[at[k] : at[k + 1]]


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(min(len(h), SHINGLE), words.shingles(h, SHINGLE).tobytes()) for h in _text_words(batch.column(1))]
        sizes, sets = pa.array([n for n, _ in found], pa.int32()), pa.array([s for _, s in found], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, sets], names=["item_id", "size", "shingles"])


def _blocks(items: DataFrame, percent: int) -> Iterator[ItemIndex]:
    held, size = [], 0
    for row in items.mapInArrow(_item_shingles, "item_id bigint, size int, shingles binary").toLocalIterator():
        found = np.frombuffer(bytes(row["shingles"]), dtype=np.uint64)
        if len(found):
            held.append((row["item_id"], row["size"], found))
            size += len(found)
        if size >= BLOCK_SHINGLES:
            yield ItemIndex(held, percent)
            held, size = [], 0
    if held:
        yield ItemIndex(held, percent)


def mark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """docs with a column leaks: the items of benchmark(item_id, text) whose shingles the text holds to percent.

    Shingles are five words, with A-Z folded to a-z. An item with fewer words is one
    shingle, its whole sequence. Items without a word, with null text or with a null item_id are not
    searched for. A null text holds nothing. Repeated items are reported
    each. An existing column named leaks is replaced.

    Items go out to the tasks in blocks of bounded size. Each block is a pass over docs, stored
    before the next begins, so that no task holds two.
    """
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(_LEAKS))
    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema.fields])
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").filter("item_id is not null")
    for number, block in enumerate(_blocks(items, percent)):
        docs = stored(spark, docs, "marked-documents") if number else docs
        docs = docs.mapInArrow(_marker(spark.sparkContext.broadcast(block)), schema)
    return docs


def _marker(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            before = batch.column(names.index("leaks")).to_pylist()
            found = (shared.value.leaks(h) for h in _text_words(batch.column(names.index("text"))))
            leaks = pa.array([a + b for a, b in zip(before, found)], _LEAK_TYPE)
            yield pa.RecordBatch.from_arrays([leaks if n == "leaks" else batch.column(n) for n in names], names=names)

    return run
