"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermatrix.llm import words

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
LENGTHS = (1, 2, 3)
SMOOTHING = 0.5
PIECE_CHARS = 1 << 20
UNKNOWN = "und"


def text_pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Runs of texts of bounded total length, with the row of each; a longer text is cut at spaces into several pieces."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while start < len(text or ""):
            end = start + PIECE_CHARS
            if end < len(text):
                end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
            piece, start = text[start:end].lower(), end
            rows.append(row)
            held.append(piece)
            size += len(piece)
            if size >= PIECE_CHARS:
                yield rows, held
                rows, held, size = [], [], 0
    if rows:
        yield rows, held


def _buckets(pieces: list[str]) -> Iterator[np.ndarray]:
    """The bucket of the n-gram at each character, for each n; BUCKETS where it would leave its piece."""
    points = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    ends = np.cumsum([len(p) for p in pieces])
    total = np.zeros(len(points), dtype=np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        total[: len(points) - n + 1] = total[: len(points) - n + 1] * np.uint64(0x100000001B3) + points[n - 1 :] + np.uint64(1)
        if n in LENGTHS:
            found = (words.mix(total + np.uint64(n << 56)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            for back in range(1, n):
                found[np.maximum(ends - back, 0)] = BUCKETS
            yield found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(0).to_pylist()
        for rows, pieces in text_pieces(batch.column(1).to_pylist()):
            lengths = [len(p) for p in pieces]
            names, owner = np.unique([labels[r] for r in rows], return_inverse=True)
            owner = np.repeat(owner, lengths)
            for found in _buckets(pieces):
                both = np.bincount(owner * (BUCKETS + 1) + found, minlength=len(names) * (BUCKETS + 1)).reshape(len(names), -1)
                for name, part in zip(names.tolist(), both):
                    counts[name] = counts.get(name, 0) + part[:BUCKETS]
    for name, found in counts.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])], names=["lang", "bucket", "n"])


class LanguageModel:
    """Log-probabilities of every n-gram bucket in every language, one row per language."""

    def __init__(self, languages: list[str], counts: np.ndarray, texts: np.ndarray):
        self.languages = languages
        totals = counts.sum(axis=1, keepdims=True) + SMOOTHING * BUCKETS
        self.weights = np.zeros((len(languages), BUCKETS + 1), dtype=np.float32)
        self.weights[:, :BUCKETS] = np.log((counts + SMOOTHING) / totals)
        self.prior = np.log((texts + 1) / (texts.sum() + len(languages)))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The log-likelihood of each text in each language."""
        out = np.tile(self.prior, (len(texts), 1))
        for rows, pieces in text_pieces(texts):
            starts = np.append(0, np.cumsum([len(p) for p in pieces])[:-1])
            for found in _buckets(pieces):
                for k, weights in enumerate(self.weights):
                    np.add.at(out[:, k], rows, np.add.reduceat(weights[found], starts, dtype=np.float64))
        return out


def fit_language_model(docs: DataFrame, max_texts: int = 4000) -> LanguageModel:
    """Learn from docs(doc_id, text, lang); rows without lang or text teach nothing.

    About max_texts texts per language are used, chosen by a hash of doc_id.
    Only counts by language and bucket reach the driver.
    """
    known = docs.filter("lang is not null and text is not null")
    texts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not texts:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for lang, n in texts.items() for x in (lang, max_texts / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    counted = known.filter(draw < shares[F.col("lang")]).select("lang", "text").mapInArrow(_count, "lang string, bucket long, n long")
    found = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(texts)
    counts = np.zeros((len(languages), BUCKETS))
    place = {lang: k for k, lang in enumerate(languages)}
    at = np.array([place[x] for x in found["lang"].to_pylist()], dtype=np.int64)
    counts[at, found["bucket"].to_numpy()] = found["n"].to_numpy()
    return LanguageModel(languages, counts, np.array([min(texts[x], max_texts) for x in languages], dtype=float))


def identify_language(spark: SparkSession, docs: DataFrame, model: LanguageModel, *carry: str | Column) -> DataFrame:
    """carry columns, lang_pred and score (posterior probability) for each row of docs, from its whole text.

    Texts that are null or hold no letter, and all texts if the model has
    learnt no language, get lang_pred 'und' and score 0. Ties go to the language
    first in alphabetical order.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            letters = np.array([text is not None and any(map(str.isalpha, text)) for text in texts], dtype=bool)
            names, best = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if model.languages and letters.any():
                scores = model.scores(texts)
                top = scores.argmax(axis=1)
                share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                names[letters] = np.array(model.languages, dtype=object)[top[letters]]
                best[letters] = share[letters]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(best)], names=[*batch.schema.names[:-1], "lang_pred", "score"]
            )

    rows = docs.select(*carry, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")
