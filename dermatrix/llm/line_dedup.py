"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join. A line is the set of its words. Words are ordered
by rarity over the whole corpus; if two lines are similar enough, the rarest few
words of each, their prefixes, share a word. Lines that meet in a prefix word
must also pass a length filter, a positional filter and a signature filter, and
what is left is verified on full word sets. The signature is the parity of a
line's words in each of 64 buckets: two lines differ in at least as many words
as their signatures differ in bits. Lines of more than 64 words also have a wide
signature with about as many buckets as words, compared before verification.

Most repeats are settled before that join, so that a line with many variants
doesn't meet all of them: equal sets form a class with one first line, and a line
that shares two of its rarest words with others is first verified against the
earliest of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dermatrix.llm import words
from dermatrix.llm.scratch import stored
from dermatrix.operators.joins import checked_broadcast

PERCENT = 80
MIN_WORDS = 1
HUB_WORDS = 5  # rarest words of a line whose neighbours in rarity it may share with an earlier line
COUNT_BITS = 20
MARK_BITS = 26
SLICE_BYTES = 1 << 19  # of text described at a time; each byte takes about a hundred more
LINE_BITS = 24  # of the number that sorts words; a text with more lines is sorted in several parts

_LINES = "doc_id long, line int, n int, signature long, digest long, check long, prefix array<int>, wide array<long>"
_PLACE = ("doc_id", "line")
_SET = ("digest", "check")  # 128 bits that stand for a line's set of words


def _line_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the lines of consecutive texts begin, the text of each, and its number there."""
    breaks = np.flatnonzero(data == 10) + 1
    begins = np.sort(np.concatenate([offsets[:-1], breaks]))
    # a break at the very end of a text starts a line in it, not in the next text
    doc = np.sort(np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets[1:], breaks - 1, side="right")]))
    return begins, doc, np.arange(len(doc)) - np.searchsorted(doc, doc)


def _line_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, each word's line, each line's row and number) for runs of whole texts."""
    for row, _, data, offsets in words.text_slices(column, SLICE_BYTES):
        starts, ends = words.spans(data, offsets)
        hashes = words.span_hashes(data, starts, ends, fold_case=True)
        begins, doc, number = _line_places(data, offsets)
        line = np.searchsorted(begins, starts, side="right") - 1
        yield row, hashes, line, np.stack([doc + row, number])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    for batch in batches:
        for _, hashes, _, _ in _line_words(batch.column(0)):
            total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
    yield pa.RecordBatch.from_pydict({"counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << COUNT_BITS, dtype=np.float64)
    for batch in batches:
        for counts in batch.column(0):
            total += np.frombuffer(counts.as_buffer(), dtype=np.float32)
    yield pa.RecordBatch.from_pydict({"counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def word_ranks(texts: DataFrame) -> np.ndarray:
    """How common the words of each hash bucket are in the whole corpus, from 0 on a logarithmic scale.

    Any order of words makes the join exact; a good one makes it fast. So a table of fixed
    size will do, however many words there are.
    """
    counts = texts.select("text").mapInArrow(_count_words, "counts binary")
    for parts in (32, 2):
        counts = counts.repartition(parts).mapInArrow(_add_counts, "counts binary")
    total = sum(np.frombuffer(bytes(r["counts"]), dtype=np.float32).astype(np.float64) for r in counts.collect())
    return np.minimum(255, 8 * np.log2(1 + total)).astype(np.uint8)


def _wide_signatures(mixed: np.ndarray, first: np.ndarray, n: np.ndarray) -> pa.ListArray:
    """For lines of more than 64 words, the parity of their words in n to 2n buckets, a power of two; else nothing.

    first and n tell where each line's words start in mixed, and how many they are.
    """
    size = np.where(n > 64, 2 ** np.ceil(np.log2(n / 64)), 0).astype(np.int64)  # in 64-bit parts
    ends = np.append(0, np.cumsum(size))
    big = np.flatnonzero(size)
    begins = np.append(0, np.cumsum(n[big]))
    at = np.arange(begins[-1]) + np.repeat(first[big] - begins[:-1], n[big])
    bucket = mixed[at] & (np.repeat(size[big], n[big]).astype(np.uint64) * np.uint64(64) - np.uint64(1))
    counts = np.bincount(bucket.astype(np.int64) + np.repeat(ends[big] * 64, n[big]), minlength=int(ends[-1]) * 64)
    parity = np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(parity))


def _bounded_lines(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What _line_words gives, in parts of fewer than 2 ** LINE_BITS lines."""
    for _, hashes, line, where in _line_words(column):
        for low in range(0, where.shape[1], 1 << LINE_BITS):
            a, b = np.searchsorted(line, [low, low + (1 << LINE_BITS)])
            yield hashes[a:b], line[a:b] - low, where[:, low : low + (1 << LINE_BITS)]


def _describe(shared, percent: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        for batch in batches:
            for hashes, line, where in _bounded_lines(batch.column(1)):
                # one number sorts a line's words by rarity: line, rank, word
                rank = ranks[hashes >> np.uint64(64 - COUNT_BITS)].astype(np.uint64)
                key = (line.astype(np.uint64) << np.uint64(40)) | (rank << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
                order = np.argsort(key)
                key = key[order]
                different = np.append(True, key[1:] != key[:-1])[: len(key)]
                key, word = key[different], hashes[order][different]
                line = (key >> np.uint64(40)).astype(np.int64)
                first = np.flatnonzero(np.append(True, line[1:] != line[:-1])[: len(line)])
                n = np.diff(np.append(first, len(line)))
                long = n >= min_words
                if not long.any():
                    continue
                token = key & np.uint64(0xFFFFFFFF)
                mixed = words.mix(token + np.uint64(1 << 40))
                digest, check = np.add.reduceat(word, first)[long], np.add.reduceat(words.mix(word), first)[long]
                signature = np.bitwise_xor.reduceat(np.uint64(1) << (mixed >> np.uint64(58)), first)[long]
                rows, numbers = where[:, line[first[long]]]
                first, n = first[long], n[long]
                size = n - (percent * n + 99) // 100 + 1
                ends = np.append(0, np.cumsum(size))
                at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(numbers.astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.array(signature.view(np.int64)),
                        pa.array(digest.view(np.int64)),
                        pa.array(check.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(token[at].astype(np.uint32).view(np.int32))),
                        _wide_signatures(mixed, first, n),
                    ],
                    names=["doc_id", "line", "n", "signature", "digest", "check", "prefix", "wide"],
                )

    return run


def _mark(doc_id, line):
    """A bucket for a line's place; the same arithmetic serves columns and arrays."""
    return (doc_id % (1 << 31) * 2654435 + line * 40503) % (1 << MARK_BITS)


def _word_sets(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def is_asked(ids: np.ndarray, number: np.ndarray) -> np.ndarray:
            mark = _mark(np.abs(ids), number)
            return (shared.value[mark >> 3] >> (mark & 7) & 1).astype(bool)

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            # most texts hold no such line, and their words need no hashing
            rows = [np.zeros(0, np.int64)]
            for row, _, data, offsets in words.text_slices(batch.column(1)):
                _, doc, number = _line_places(data, offsets)
                rows.append(np.unique(doc[is_asked(ids[doc + row], number)]) + row)
            batch = batch.take(pa.array(np.concatenate(rows)))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for _, hashes, line, where in _line_words(batch.column(1)):
                asked = is_asked(ids[where[0]], where[1])
                bounds = np.searchsorted(line, np.append(np.flatnonzero(asked), np.flatnonzero(asked) + 1)).reshape(2, -1).T
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in bounds]
                rows, numbers = where[:, asked]
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                flat = np.concatenate(sets) if sets else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(numbers.astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    names=["doc_id", "line", "words"],
                )

    return run


def _folded(wide: str, parts: Column) -> Column:
    """A wide signature at parts 64-bit parts, that is, at its own length or half of it."""
    half = F.zip_with(F.slice(wide, 1, parts), F.slice(wide, parts + 1, parts), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(wide) > parts, half).otherwise(F.col(wide))


def _wide_may_match(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """pairs without those of long lines whose wide signatures rule out the wanted similarity.

    Pairs with a short line, or whose signatures are more than one doubling apart,
    stay for the exact check.
    """
    long = lines.filter(F.size("wide") > 0)
    mine = long.select(*_PLACE, "n", "wide")
    theirs = long.select(F.struct(*_PLACE).alias("other"), F.col("n").alias("m"), F.col("wide").alias("other_wide"))
    both = pairs.join(mine, [*_PLACE], "left").join(theirs, "other", "left")
    small, large = F.least(F.size("wide"), F.size("other_wide")), F.greatest(F.size("wide"), F.size("other_wide"))
    bits = F.zip_with(_folded("wide", small), _folded("other_wide", small), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    apart = (large <= 2 * small) & ((100 + percent) * differ > (100 - percent) * (F.col("n") + F.col("m")))
    return both.filter(~F.coalesce(apart, F.lit(False))).select(*_PLACE, "other")


def _verified(spark: SparkSession, source: DataFrame, lines: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The places of pairs(doc_id, line, other) whose word sets have the wanted similarity with other's.

    Word sets are read again from the texts, only for lines whose bucket a pair marks.
    """
    pairs = stored(spark, _wide_may_match(pairs, lines, percent), "line-pairs")
    places = pairs.select(*_PLACE).unionByName(pairs.select("other.*"))
    mark = _mark(F.abs("doc_id"), F.col("line").cast("long"))
    marks = places.select((mark + 1).alias("m")).groupBy(F.bitmap_bucket_number("m").alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("m")).alias("bits"))
    wanted = np.zeros((1 << MARK_BITS) // 8 + 4096, dtype=np.uint8)
    for row in marks.collect():  # at most 2,049 bitmaps of 4 KiB
        low = (row["b"] - 1) * 4096
        wanted[low : low + 4096] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    sets = source.mapInArrow(_word_sets(spark.sparkContext.broadcast(wanted)), "doc_id long, line int, words array<long>")
    sets = stored(spark, sets, "line-words")
    theirs = sets.select(F.struct(*_PLACE).alias("other"), F.col("words").alias("other_words"))
    both = pairs.join(sets, [*_PLACE]).join(theirs, "other")
    shared = F.size(F.array_intersect("words", "other_words"))
    return both.filter(100 * shared >= percent * (F.size("words") + F.size("other_words") - shared)).select(*_PLACE).distinct()


def _may_match(a: str, b: str, percent: int) -> Column:
    """Whether the lengths and signatures of two lines allow the wanted similarity."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = F.bit_count(F.col(f"{a}.signature").bitwiseXOR(F.col(f"{b}.signature")))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def _prefix_pairs(lines: DataFrame, percent: int) -> DataFrame:
    """Lines and earlier lines that share a prefix word and pass the length, positional and signature filters."""
    index = lines.select(*_PLACE, "n", "signature", F.posexplode("prefix").alias("at", "word"))
    a, b = index.alias("a"), index.alias("b")
    n, m = F.col("a.n"), F.col("b.n")
    # shared words number at most those from here on; similar lines share percent / (100 + percent) of n + m
    room = F.least(n - F.col("a.at"), m - F.col("b.at"))
    earlier = (F.col("b.doc_id") < F.col("a.doc_id")) | ((F.col("b.doc_id") == F.col("a.doc_id")) & (F.col("b.line") < F.col("a.line")))
    near = _may_match("a", "b", percent) & ((100 + percent) * room >= percent * (n + m))
    met = a.join(b, (F.col("a.word") == F.col("b.word")) & near & earlier)
    return met.select("a.doc_id", "a.line", F.struct("b.doc_id", "b.line").alias("other")).distinct()


def repeated_lines(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, line) of every line to remove from docs(doc_id, text); lines count from 0.

    Order is by doc_id and line. Each removed line has a Jaccard similarity of
    percent / 100 or more with an earlier line, and no two lines that stay are that
    similar. Lines with fewer than min_words different words stay; lines without a
    word always do.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    ranks = spark.sparkContext.broadcast(word_ranks(source))
    lines = stored(spark, source.mapInArrow(_describe(ranks, percent, min_words), _LINES), "lines")
    first = lines.groupBy(*_SET).agg(F.min(F.struct(*_PLACE, "n", "signature", "prefix")).alias("first"))
    first = stored(spark, first.select(*_SET, "first.*"), "line-classes")
    firsts = first.select(*_SET, F.struct(*_PLACE).alias("first"))
    copies = lines.select(*_PLACE, *_SET).join(firsts, [*_SET]).filter(F.struct(*_PLACE) != F.col("first")).select(*_PLACE)
    first = first.filter(100 * F.col("n") >= percent * (F.col("n") + 1))  # a shorter line is only similar to its equals

    pair = F.transform(F.sequence(F.lit(1), F.least(F.size("prefix"), F.lit(HUB_WORDS)) - 1), lambda k: F.xxhash64(F.slice("prefix", k, 2)))
    keyed = first.filter(F.size("prefix") > 1).select(F.struct(*_PLACE, "n", "signature").alias("place"), F.explode(pair).alias("hub"))
    hubs = stored(spark, keyed.groupBy("hub").agg(F.min("place").alias("other"), F.max("place").alias("last")).filter("other < last"), "line-hubs")
    ties = keyed.join(hubs.select("hub", "other"), "hub").filter((F.col("place") != F.col("other")) & _may_match("place", "other", percent))
    ties = ties.select("place.doc_id", "place.line", F.struct("other.doc_id", "other.line").alias("other")).distinct()
    variants = stored(spark, _verified(spark, source, lines, ties, percent), "line-variants")

    left = stored(spark, first.join(variants, [*_PLACE], "left_anti").select(*_PLACE, "n", "signature", "prefix"), "distinct-lines")
    similar = _verified(spark, source, lines, _prefix_pairs(left, percent), percent)
    return copies.unionByName(variants).unionByName(similar)


@F.arrow_udf(StringType())
def _without_lines(text: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers; null where text is null."""
    out = []
    for whole, numbers in zip(text.to_pylist(), removed.to_pylist()):
        gone = set(numbers or [])
        out.append(None if whole is None else "\n".join([x for k, x in enumerate(whole.split("\n")) if k not in gone]))
    return pa.array(out, pa.string())


def dedup_lines(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """docs without their repeated lines, and a column removed_lines with the numbers of those.

    See repeated_lines for which lines go. Rows with a null doc_id or text pass
    unchanged; rows that repeat a doc_id lose the same lines. removed_lines is null where
    nothing was removed; an existing column of that name is replaced.
    """
    docs = docs.drop("removed_lines")
    gone = repeated_lines(spark, docs, percent, min_words).groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("line").alias("removed_lines"))
    gone = checked_broadcast(stored(spark, gone, "removed-lines"))  # while it is small, texts need no shuffle
    joined = docs.join(gone, docs["doc_id"] == gone["gone_id"], "left").select(*[docs[c] for c in docs.columns], "removed_lines")
    changed = F.when(F.col("removed_lines").isNotNull(), F.col("text"))  # other texts stay where they are
    without = _without_lines.asNondeterministic()  # or a later filter on text would run it twice
    return joined.withColumn("text", F.coalesce(without(changed, "removed_lines"), "text"))
