"""Pack documents into training sequences of a fixed number of tokens.

Harmonic packing: a piece of length l belongs to the reciprocal class k with
capacity / (k + 1) < l <= capacity / k, and a sequence of class k takes exactly
k pieces. A document that fits its class badly is cut so that one part fills a
share of the next class exactly. Pieces below the smallest class fill sequences
one after another. No decision looks at other tasks, so every worker packs the
documents of its own partitions; what is left in its open sequences at the end
is joined, and the last tokens form sequences of power-of-two lengths, which
need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.llm.token_ids import word_encoder

CAPACITY = 2048
CLASSES = 32
SPARE = 1 / 48  # share of its place in a class that a piece may leave empty
END_ID = 1
FLUSH_ROWS = 2_000  # pieces returned at a time, each of at most a sequence's ids


def cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then parts that fit a class well."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        place = capacity // k
        if k >= CLASSES or place - rest <= SPARE * place:
            pieces.append(rest)
            break
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return pieces


class _Packer:
    """Open sequences of one task, by class. A piece is (document, start, ids, document's tokens)."""

    def __init__(self, first_sequence: int, capacity: int):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.filled = 0  # tokens in the open sequence of small pieces

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for piece in pieces:
            out.append((*piece, self.next, offset))
            offset += len(piece[2])
        self.next += 1
        return out

    def add(self, piece: tuple) -> list[tuple]:
        """Pieces with sequence and offset once their sequence is complete."""
        length = len(piece[2])
        k = min(self.capacity // length, CLASSES)
        held = self.open.setdefault(k, [])
        if k < CLASSES:
            held.append(piece)
            return self._close(self.open.pop(k)) if len(held) == k else []
        done = []
        if self.filled + length > self.capacity:
            done = self._close(held)
            held = self.open[k] = []
            self.filled = 0
        held.append(piece)
        self.filled += length
        return done

    def finish(self) -> list[tuple]:
        """Join what the open sequences hold and cut it into full and power-of-two lengths."""
        pieces = [p for held in self.open.values() for p in held]
        total = sum(len(p[2]) for p in pieces)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << b for b in reversed(range(self.capacity.bit_length())) if (total % self.capacity) >> b & 1]
        out, current = [], []
        room = sizes.pop(0) if sizes else 0
        for doc, start, ids, tokens in pieces:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                current.append((doc, start, part, tokens))
                start += len(part)
                room -= len(part)
                if not room:
                    out += self._close(current)
                    current, room = [], sizes.pop(0) if sizes else 0
        return out


def _packed(path: str, capacity: int, with_ids: bool):
    def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        docs, starts, ids, tokens, sequences, offsets = zip(*rows)
        crcs = [zlib.crc32(i.astype("<u4").tobytes()) for i in ids]
        columns = {
            "doc_id": pa.array(docs, kind),
            "start": pa.array(starts, pa.int64()),
            "length": pa.array([len(i) for i in ids], pa.int64()),
            "ids_crc32": pa.array(crcs, pa.int64()),
            "doc_tokens": pa.array(tokens, pa.int64()),
            "sequence_id": pa.array(sequences, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
        }
        if with_ids:
            ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            columns["token_ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        packer = _Packer(TaskContext.get().partitionId() << 36, capacity)
        kind, rows = pa.int64(), []
        for batch in batches:
            kind = batch.column(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids = np.append(ids, np.uint32(END_ID))
                start = 0
                for length in cuts(len(ids), capacity):
                    # copied, so that an open sequence doesn't keep its whole slice in memory
                    rows += packer.add((doc, start, ids[start : start + length].copy(), len(ids)))
                    start += length
                if len(rows) >= FLUSH_ROWS:
                    yield batch_of(rows, kind)
                    rows = []
        rows += packer.finish()
        if rows:
            yield batch_of(rows, kind)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Pieces of the token ids of docs(doc_id, text), dealt into sequences of at most capacity tokens.

    tokenizer_file is a lower-casing, white-space-splitting tokenizer file that
    every worker can read. Each document's ids end with id 1; a null or empty text is that id
    alone. Repeated rows are packed each. capacity is a power of two.

    Returns for each piece doc_id, start (the document's ids before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset in the sequence and, with with_ids, token_ids. A
    sequence is padded to capacity unless its length is a power of two. Other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", token_ids array<int>" if with_ids else ""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_packed(tokenizer_file, capacity, with_ids), schema)
