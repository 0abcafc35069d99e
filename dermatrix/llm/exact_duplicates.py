"""Documents with equal texts, found by merging sorted runs of digests.

A run is a sorted array with one entry for each different digest: the digest, the
smallest identifier seen with it and the number of rows. Every task turns its
documents into runs. Then runs exchange entries in binomial rounds, as the nodes of
a hypercube do: in a round, the runs whose numbers differ in one group of bits deal
their entries among themselves by the same bits of the digest, and each merges what
it receives. After the last round a run's number is the beginning of its digests,
so equal digests have met.

Copies are merged at every level. So a text that fills a third of the corpus
sends one entry from each run to the next round, and no run outgrows its bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermatrix.llm import words
from dermatrix.llm.scratch import stored

RUN_ROWS = 1 << 15  # entries of a run, about
FAN_BITS = 3  # a round joins up to 2 ** FAN_BITS runs
COMMON_SHARE = 10_000  # texts that make up more than one in so many rows are fewer than that

_ENTRY = np.dtype([("a", "u8"), ("b", "u8"), ("c", "u8"), ("d", "u8"), ("id", "i8"), ("named", "i8"), ("rows", "i8")])
_WORDS = ("a", "b", "c", "d")
_RUNS = "run long, entries binary"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, _, data, offsets in words.text_slices(batch.column(1)):
            folded = memoryview(_FOLD[data])
            found += [hashlib.sha256(folded[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "digest"])


def merged(entries: np.ndarray) -> np.ndarray:
    """A run from the entries of several: digests ascending, each once, with its smallest identifier."""
    if not len(entries):
        return entries
    entries = entries[np.argsort(entries["a"], kind="stable")]  # a merge, as its input is made of sorted runs
    same = entries["a"][1:] == entries["a"][:-1]
    rest = np.logical_and.reduce([entries[w][1:] == entries[w][:-1] for w in _WORDS[1:]])
    if (same & ~rest).any():  # different digests that begin alike
        entries = entries[np.lexsort([entries[w] for w in reversed(_WORDS)])]
        same = np.logical_and.reduce([entries[w][1:] == entries[w][:-1] for w in _WORDS])
    first = np.flatnonzero(np.append(True, ~same))
    run = entries[first]
    run["id"] = np.minimum.reduceat(np.where(entries["named"] > 0, entries["id"], np.iinfo(np.int64).max), first)
    for counted in ("named", "rows"):
        run[counted] = np.add.reduceat(entries[counted], first)
    return run


def _dealt(run: np.ndarray, number: int, bits: int, width: int, total: int) -> Iterator[tuple[int, bytes]]:
    """The parts of a run for each run of its group. width bits of the number, after the first bits, are replaced."""
    low = total - bits - width
    digit = ((run["a"] >> np.uint64(64 - bits - width)) & np.uint64((1 << width) - 1)).astype(np.int64) if width else np.zeros(len(run), np.int64)
    ends = np.searchsorted(digit, np.arange((1 << width) + 1))  # all digests agree in the bits before these
    for value, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        if b > a:
            yield number & ~(((1 << width) - 1) << low) | (value << low), run[a:b].tobytes()


def _first_runs(width: int, total: int, run_rows: int, largest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, made = [], 0, 0
        partition = TaskContext.get().partitionId()

        def send() -> pa.RecordBatch:
            # runs of one task start from different numbers, so that a large file fills all of them
            number = int(words.mix(np.array([(partition << 24) + made], dtype=np.uint64))[0]) % (1 << total)
            parts = list(_dealt(merged(np.concatenate(held)), number, 0, width, total))
            return pa.RecordBatch.from_arrays([pa.array([n for n, _ in parts], pa.int64()), pa.array([e for _, e in parts], pa.binary())], names=["run", "entries"])

        for batch in batches:
            for start in range(0, batch.num_rows, run_rows):
                part = batch.slice(start, run_rows)
                entries = np.zeros(part.num_rows, dtype=_ENTRY)
                digests = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype=">u8").reshape(-1, 4)
                for k, w in enumerate(_WORDS):
                    entries[w] = digests[:, k]
                ids = part.column(0).fill_null(0).to_numpy(zero_copy_only=False)
                entries["id"] = ~ids if largest else ids
                entries["named"] = part.column(0).is_valid().to_numpy(zero_copy_only=False)
                entries["rows"] = 1
                held.append(entries)
                size += len(entries)
                if size >= run_rows:
                    yield send()
                    held, size, made = [], 0, made + 1
        if held:
            yield send()

    return run


def _received(table: pa.Table) -> np.ndarray:
    return merged(np.concatenate([np.frombuffer(e, dtype=_ENTRY) for e in table.column("entries").to_pylist()]))


def _exchange(bits: int, width: int, total: int):
    def run(table: pa.Table) -> pa.Table:
        parts = list(_dealt(_received(table), table.column("run")[0].as_py(), bits, width, total))
        return pa.table({"run": pa.array([n for n, _ in parts], pa.int64()), "entries": pa.array([e for _, e in parts], pa.binary())})

    return run


def _groups(largest: bool):
    def run(table: pa.Table) -> pa.Table:
        found = _received(table)
        digests = np.stack([found[w] for w in _WORDS], axis=1).astype(">u8").tobytes()
        ids = ~found["id"] if largest else found["id"]
        return pa.table(
            {
                "digest": pa.array([digests[k : k + 32] for k in range(0, len(digests), 32)], pa.binary()),
                "keep_id": pa.array(ids, mask=found["named"] == 0),
                "group_size": pa.array(found["rows"]),
            }
        )

    return run


def digest_groups(digests: DataFrame, rows: int, largest: bool = False, run_rows: int = RUN_ROWS) -> DataFrame:
    """(digest, keep_id, group_size) for every different digest of digests(doc_id, digest), which has about so many rows."""
    total = max(0, (max(1, rows) - 1) // run_rows).bit_length()
    rounds = max(1, -(-total // FAN_BITS))
    widths = [total // rounds + (k < total % rounds) for k in range(rounds)]
    runs = digests.mapInArrow(_first_runs(widths[0], total, run_rows, largest), _RUNS)
    bits = widths[0]
    for width in widths[1:]:
        runs = runs.groupBy("run").applyInArrow(_exchange(bits, width, total), _RUNS)
        bits += width
    return runs.groupBy("run").applyInArrow(_groups(largest), "digest binary, keep_id long, group_size long")


def exact_duplicates(spark: SparkSession, docs: DataFrame, keep: str = "smallest", run_rows: int = RUN_ROWS) -> DataFrame:
    """For each row of docs(doc_id, text), which row with the same text stays.

    Texts are equal when they are identical after turning A-Z into a-z; a null text
    counts as empty, and all empty texts are equal. keep says whether the smallest or
    the largest doc_id of a group stays.

    Returns doc_id, keep_id, group_size (rows with this text), kept and digest (SHA-256
    of the text so compared). A null doc_id stays only where its group has no other;
    keep_id is null there. Rows that share text and doc_id are all kept or all dropped.
    Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = stored(spark, source.mapInArrow(_digests, "doc_id long, digest binary"), "digests")
    rows = digests.count()
    groups = digest_groups(digests, rows, keep == "largest", run_rows).filter("group_size > 1")
    groups = stored(spark, groups, "copies")
    # The commonest texts, at most COMMON_SHARE of them, go to every task; no task then receives all copies of one.
    is_common = F.col("group_size") * COMMON_SHARE > rows
    common = F.broadcast(groups.filter(is_common))
    hot = digests.join(common, "digest")
    others = digests.join(F.broadcast(groups.filter(is_common).select("digest")), "digest", "left_anti").join(groups.filter(~is_common), "digest", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return hot.unionByName(others).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )
