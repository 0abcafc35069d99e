"""Near-duplicate documents by MinHash sketches, banding and exact checks.

A document is the set of its distinct word shingles. Sketches follow "Fast
Similarity Sketching" (Dahlgaard, Knudsen, Thorup, 2017): in every round a hash
throws each shingle into one bin, and a bin keeps the smallest value of the
first round that reaches it; bins still empty after as many rounds as there are
bins take the minimum over all shingles. So every coordinate fills, and the
share of equal coordinates concentrates around the similarity as it would for
independent MinHashes, at a cost near one hash per shingle for long texts.

The steps:

1. One scan makes a sketch and a checksum of each document's shingle set.
   Equal sets form a class, and only the smallest id of a class goes on.
2. Documents that agree on all coordinates of a band are tied to the smallest
   of them; tied documents form a family.
3. Within a family all pairs are compared on full shingle sets. A large family
   is dealt into blocks of bounded size and each pair of blocks is a task of its
   own, which returns only enough links to hold its connected documents together.
4. Connected links give each document its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermatrix.llm import words
from dermatrix.llm.components import components
from dermatrix.llm.scratch import stored

SHINGLE = 5
BANDS = 40
ROWS = 8
BLOCK_SHINGLES = 400_000
BLOCK_DOCS = 1_000

_SKETCHES = "id long, n_shingles long, sum_a long, sum_b long, bands array<long>"


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """size coordinates for a non-empty set of 64-bit hashes; equal coordinates come from a shared item."""
    filled = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    step = 0
    while step < size:
        upto = min(size, step + max(1, math.ceil(3 * size / len(items))))
        rounds = np.arange(step, upto, dtype=np.uint64)[:, None]
        h = words.mix(items[None, :] + rounds * np.uint64(0xD1B54A32D192ED03))
        bins = ((h >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        np.minimum.at(filled, bins.ravel().astype(np.int64), ((rounds << np.uint64(32)) | (h & low)).ravel())
        step = upto
        if filled.max() >> np.uint64(32) < size:
            return filled
    for k in np.flatnonzero(filled >> np.uint64(32) >= size):
        h = words.mix(items + np.uint64((size + int(k)) * 0xD1B54A32D192ED03 % (1 << 64)))
        filled[k] = np.uint64((size + int(k)) << 32) | (h & low).min()
    return filled


def _band_keys(coordinates: np.ndarray, bands: int, rows: int) -> np.ndarray:
    weights = words.mix(np.arange(1, rows + 1, dtype=np.uint64))  # odd or even, sums differ unless all rows agree
    keys = (words.mix(coordinates.reshape(bands, rows)) * (weights | np.uint64(1))).sum(axis=1, dtype=np.uint64)
    return words.mix(keys + np.arange(bands, dtype=np.uint64))


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in words.text_slices(column):
        starts, ends = words.spans(data, offsets)
        hashes = words.span_hashes(data, starts, ends, fold_case=True)
        bounds = words.word_bounds(offsets, starts)
        for k in range(len(offsets) - 1):
            yield words.shingles(hashes[bounds[k] : bounds[k + 1]], size)


def _sketches(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums_a, sums_b, keys = [], [], [], []
            for found in _shingle_sets(batch.column(1), size):
                counts.append(len(found))
                sums_a.append(found.sum(dtype=np.uint64))
                sums_b.append(words.mix(found).sum(dtype=np.uint64))
                keys.append(_band_keys(sketch(found, bands * rows), bands, rows) if len(found) else np.zeros(0, np.uint64))
            ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(sums_a, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(sums_b, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                names=["id", "n_shingles", "sum_a", "sum_b", "bands"],
            )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([found.tobytes() for found in _shingle_sets(batch.column(batch.schema.names.index("text")), size)], pa.binary())
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [sets], names=[*kept, "shingles"])

    return run


def shared_counts(sets: list[np.ndarray], cells: int = 1 << 22) -> np.ndarray:
    """How many shingles each pair of sets shares, exactly."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[item] > 1
    item, owner = item[several], owner[several]
    order = np.argsort(item, kind="stable")
    _, item = np.unique(item[order], return_inverse=True)
    owner = owner[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, cells // len(sets))
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        a, b = np.searchsorted(item, [low, low + width])
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owner[a:b], item[a:b] - low] = 1
        total += holds @ holds.T
    return total.astype(np.int64)


def _spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to connect what linked connects: each node with the one that reached it first."""
    unseen, found = np.ones(len(linked), dtype=bool), []
    for root in range(len(linked)):
        if not unseen[root]:
            continue
        unseen[root] = False
        queue = [root]
        while queue:
            node = queue.pop()
            new = np.flatnonzero(linked[node] & unseen)
            unseen[new] = False
            found += [(node, int(k)) for k in new]
            queue += new.tolist()
    return found


def _check_block(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shared = shared_counts(sets)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(linked, False)
        pairs = np.array(_spanning_links(linked), dtype=np.int64).reshape(-1, 2)
        return pa.table({"u": ids[pairs[:, 0]], "v": ids[pairs[:, 1]]})

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85, shingle: int = SHINGLE) -> DataFrame:
    """The near-duplicate component of every document of docs(doc_id, text).

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least percent / 100 (80 or more; the banding is laid out for that: at
    0.85 a pair is missed about 3 times in a million). Words are compared with
    A-Z folded to a-z. Documents with fewer words than a shingle form one
    shingle; null or blank texts have none and are linked with nothing.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, its own included) and kept (true for that document). Rows with a
    null doc_id are left out, as nothing could refer to them; rows that repeat a doc_id are all
    returned and share a component when their texts do. Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null")
    every = stored(spark, source.mapInArrow(_sketches(shingle, BANDS, ROWS), _SKETCHES), "sketches")
    set_key = ["n_shingles", "sum_a", "sum_b"]
    classes = stored(spark, every.filter("n_shingles > 0").groupBy(*set_key).agg(F.min("id").alias("first_id")), "classes")

    banded = every.join(classes.withColumnRenamed("first_id", "id"), ["id", *set_key], "left_semi").dropDuplicates(["id", *set_key])
    banded = stored(spark, banded.select("id", "n_shingles", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last")
    ties = banded.join(stored(spark, shared, "hubs"), "band").filter("id <> hub").select(F.col("id").alias("u"), F.col("hub").alias("v"))
    families = stored(spark, components(spark, ties), "families").withColumnRenamed("node", "id").withColumnRenamed("component", "family")

    members = every.select("id", "n_shingles").join(families, "id").dropDuplicates(["id"])
    sizes = members.groupBy("family").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks")
    )
    members = stored(spark, members.join(sizes, "family").select("id", "family", "blocks"), "members")
    sets = source.join(members, "id").mapInArrow(_full_sets(shingle), "id long, family long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("id", "shingles", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = dealt.groupBy("family", "low", "high").applyInArrow(_check_block(percent), "u long, v long")
    found = stored(spark, components(spark, links), "components").withColumnRenamed("node", "first_id")

    placed = classes.join(found, "first_id", "left").select(*set_key, F.coalesce("component", "first_id").alias("component"))
    placed = stored(spark, placed, "placed")
    component = F.coalesce("component", "id")
    return every.select("id", *set_key).join(placed, set_key, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
