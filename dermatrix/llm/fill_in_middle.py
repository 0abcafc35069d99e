"""Documents rearranged for learning to fill in a missing middle.

A text is cut at two word boundaries into prefix, middle and suffix. Each part gets
a sentinel in front, and parts change places inside one buffer: two neighbouring
blocks are exchanged by reversing each of them and then both together. The same
rotation the other way round restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.llm import words

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
PERCENT = 50  # of documents that are rearranged
SUFFIX_FIRST_PERCENT = 80  # of those, the ones that begin with the suffix

_FORMS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange buffer[start:middle] and buffer[middle:end] by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """text cut at two places, as prefix-suffix-middle ('psm') or suffix-prefix-middle ('spm')."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytes:
    """The text that rearrange was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    middle_at = buffer.find(MIDDLE)
    if form == "psm":
        middle = buffer.find(SUFFIX)
        suffix = middle + len(buffer) - middle_at
        rotate(buffer, middle, middle_at, len(buffer))
    else:
        prefix_at = buffer.find(PREFIX)
        middle, suffix = middle_at - prefix_at, len(buffer) - prefix_at
        rotate(buffer, 0, prefix_at, len(buffer))
    for at, sentinel in ((suffix, SUFFIX), (middle, MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def _draws(doc_id: int, seed: int) -> list[int]:
    """Four numbers that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]


def _boundaries(ends: np.ndarray, size: int) -> np.ndarray:
    """Where a text of size bytes may be cut: its start, behind each word, and its end."""
    behind = [] if size == 0 or (len(ends) and ends[-1] == size) else [size]
    return np.concatenate([[0], ends, behind]).astype(np.int64)


def _code_points(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _forms(seed: int, percent: int, suffix_first_percent: int):
    def one(doc_id: int | None, data: np.ndarray, ends: np.ndarray) -> tuple:
        at = _boundaries(ends, len(data))
        n, text = len(at) - 1, data.tobytes()
        plain = (doc_id, n, "plain", None, None, text)
        if doc_id is None or not text or any(sentinel in text for sentinel in (PREFIX, SUFFIX, MIDDLE)):
            return plain
        h1, h2, h3, h4 = _draws(doc_id, seed)
        if h3 % 100 >= percent:
            return plain
        first, second = sorted((int(at[h1 % (n + 1)]), int(at[h2 % (n + 1)])))
        form = "spm" if h4 % 100 < suffix_first_percent else "psm"
        return doc_id, n, form, _code_points(data[:first]), _code_points(data[first:second]), bytes(rearrange(text, first, second, form))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, end, data, offsets in words.text_slices(batch.column(1)):
                _, ends = words.spans(data, offsets)
                held = np.searchsorted(ends, offsets, side="right")
                rows = [
                    one(ids[row + k], data[offsets[k] : offsets[k + 1]], ends[held[k] : held[k + 1]] - offsets[k]) for k in range(end - row)
                ]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names=names)

    return run


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, percent: int = PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """Each row of docs(doc_id, text) as training text, about percent of them rearranged.

    Returns doc_id, n (the units between which a cut may fall: words with the white
    space before them, and white space at the end), form ('plain', 'psm' or 'spm'),
    prefix_chars and middle_chars (null for 'plain') and output. Cuts and form depend on
    doc_id and seed alone. Texts stay plain if they are empty, null (read as empty) or hold
    a sentinel, or if doc_id is null. Texts of any length stay whole; repeated
    rows give repeated results; other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(_forms(seed, percent, suffix_first_percent), _FORMS).withColumn("output", F.col("output").cast("string"))


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        outputs = batch.column(names.index("output")).cast(pa.large_binary())
        texts = [restore(output.as_py() or b"", form.as_py()) for output, form in zip(outputs, batch.column(names.index("form")))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*names, "restored"])


def with_restored_text(forms: DataFrame) -> DataFrame:
    """The result of fill_in_middle with a column restored, the text rebuilt from output and form alone."""
    forms = forms.drop("restored")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in forms.schema.fields)
    return forms.mapInArrow(_restored, f"{schema}, restored binary").withColumn("restored", F.col("restored").cast("string"))
