"""Score documents for abusive language.

A lexicon of abusive terms is learnt from labelled documents. Its trie is
intersected with Levenshtein automata, which gives one deterministic table that
recognises every term and its misspellings; numpy runs all words of a batch
through it at once, and most words leave after two or three letters. Each hit is
then weighed by the words around it: terms that are quoted or reported count
less than terms thrown at somebody. Terms that clean texts hold too, by chance,
count by how densely a text holds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermatrix.llm.language import text_pieces

MIN_STEM = 4  # letters of the shortest term or stem
MAX_LETTERS = 40  # longer words are no terms
FUZZY_FROM = 6  # terms from this length on may hold one misspelt, missing or extra letter
MIN_PRECISION = 0.9
MIN_CONTEXTS = 6  # different words before a term in abusive texts, at least
MIN_SHARE = 0.02  # and at least so many for each abusive text

CERTAIN = 0.998  # precision from which one hit is enough; the other terms are doubtful
MISSPELT = 0.45  # weights of a hit, relative to a plain one
QUOTED = 0.3
REPORTED = 0.6
WINDOW_CHARS = 60
QUOTES = "\"“”„«»"
REPORTING = re.compile(
    r"\b(said|says|called|wrote|quote[ds]?|word|term|slur|sagte|nannte|schrieb|wort|dijo|llamó|escribió|palabra|dit|appelé|écrit|mot)\b", re.I
)
_SPLIT = r"[^\p{L}\p{N}]+"


class Density(NamedTuple):
    """Doubtful hits per word in the abusive and the clean texts that hold any, and the odds of the former."""

    abusive: float
    clean: float
    odds: float


def _drawn(labels: DataFrame, max_texts: int) -> tuple[DataFrame, int, int]:
    """labels of about max_texts texts of either kind, chosen by a hash of doc_id, and how many abusive and clean ones that is."""
    labels = labels.select("doc_id", "toxic").filter("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("toxic") == 1, max_texts / max(bad, 1)).otherwise(max_texts / max(good, 1))
    return F.broadcast(labels.filter(draw < share)), min(max_texts, bad), min(max_texts, good)


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_texts: int = 3000) -> dict[str, tuple[bool, float]]:
    """Abusive terms from docs(doc_id, text) and labels(doc_id, toxic): whether each is a whole word, and its precision.

    About max_texts texts of either label are used, chosen by a hash of doc_id. A
    word counts once for each different word before it, so copies of a text add
    nothing. A stem is kept in place of its words if many different words continue it.
    """
    drawn, n_bad, n_good = _drawn(labels, max_texts)
    if not n_bad or not n_good:
        return {}
    found = F.split(F.lower("text"), _SPLIT)
    texts = docs.select("doc_id", "text").join(drawn, "doc_id").select("toxic", F.array_compact(found).alias("words"))
    pairs = F.arrays_zip(F.array_prepend("words", F.lit("")).alias("before"), F.col("words").alias("word"))
    pairs = texts.select("toxic", F.inline(pairs)).filter(F.length("word").between(MIN_STEM, MAX_LETTERS)).distinct()
    words = pairs.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    cut = F.explode(F.sequence(F.lit(MIN_STEM), F.length("word")))
    whole = (F.length("word") == F.col("n")).cast("int")
    stems = words.select("word", "bad", "good", cut.alias("n")).groupBy(F.expr("left(word, n)").alias("stem"))
    stems = stems.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.sum(whole * F.col("bad")).alias("whole_bad"), F.sum(whole * F.col("good")).alias("whole_good"))

    def precision(bad: Column, good: Column, unseen: float = 0.5) -> Column:
        return bad / n_bad / (bad / n_bad + (good + unseen) / n_good)

    # a term is a stem if the longer words alone would make it one
    more_bad, more_good = F.col("bad") - F.col("whole_bad"), F.col("good") - F.col("whole_good")
    is_stem = (more_bad >= 0.1 * F.col("bad")) & (precision(more_bad, more_good) >= MIN_PRECISION)
    bad, good = F.when(is_stem, F.col("bad")).otherwise(F.col("whole_bad")), F.when(is_stem, F.col("good")).otherwise(F.col("whole_good"))
    stems = stems.select("stem", is_stem.alias("is_stem"), bad.alias("bad"), precision(bad, good).alias("sure"), precision(bad, good, 0).alias("precision"))
    chosen = stems.filter((F.col("bad") >= max(MIN_CONTEXTS, MIN_SHARE * n_bad)) & (F.col("sure") >= MIN_PRECISION))
    rows = {r["stem"]: r for r in chosen.collect()}  # few, as each fills a share of the texts
    lexicon: dict[str, tuple[bool, float]] = {}
    longer: dict[str, str] = {}  # the continuation that holds nearly all of a stem
    for stem in rows:
        if stem[:-1] in rows and rows[stem]["bad"] >= 0.9 * rows[stem[:-1]]["bad"]:
            longer[stem[:-1]] = stem
    for stem in sorted(rows, key=len):
        if stem[:-1] not in rows:
            while stem in longer:
                stem = longer[stem]
            lexicon[stem] = (not rows[stem]["is_stem"], float(rows[stem]["precision"]))
    return lexicon


class TermAutomaton:
    """A table that takes a word letter by letter to the lexicon term it is, or nearly is."""

    def __init__(self, lexicon: dict[str, tuple[bool, float]]):
        self.terms = sorted(lexicon)
        self.precision = np.array([lexicon[t][1] for t in self.terms])
        letters = sorted({c for t in self.terms for c in t})
        self.classes = np.full(0x110000, len(letters) + 1, dtype=np.uint16)  # 0 ends a word, the last class is any other letter
        self.classes[[c for c in range(0x10000) if not chr(c).isalnum()]] = 0
        for k, c in enumerate(letters):
            self.classes[ord(c)] = k + 1
        children: list[dict[int, int]] = [{}]
        term_at: dict[int, int] = {}
        for k, term in enumerate(self.terms):
            node = 0
            for c in term:
                node = children[node].setdefault(int(self.classes[ord(c)]), len(children))
                if node == len(children):
                    children.append({})
            term_at[node] = k
        self._determinise(children, term_at, lexicon, len(letters) + 2)

    def _determinise(self, children, term_at, lexicon, width: int) -> None:
        def closed(places: dict[int, int]) -> frozenset:
            """places (trie node: edits so far) and what skipping a letter of a term adds."""
            for node, edits in list(places.items()):
                if not edits:
                    for child in children[node].values():
                        places.setdefault(child, 1)
            return frozenset(places.items())

        def hit(state: frozenset, stems: bool) -> tuple[int, int] | None:
            found = [(edits, term_at[n]) for n, edits in state if n in term_at and (not edits or len(self.terms[term_at[n]]) >= FUZZY_FROM)]
            found = [(e, k) for e, k in found if not stems or not lexicon[self.terms[k]][0]]
            return min(found) if found else None

        def step(state: frozenset, letter: int) -> frozenset:
            after: dict[int, int] = {}
            for node, edits in state:
                moves = [(children[node][letter], edits)] if letter in children[node] else []
                if not edits:
                    moves += [(node, 1), *((child, 1) for child in children[node].values())]
                for n, e in moves:
                    after[n] = min(e, after.get(n, e))
            return closed(after)

        first = closed({0: 0})
        numbers, queue, table, ends = {frozenset(): 0, first: 1}, [first], {0: np.zeros(width, np.int32)}, {0: None, 1: None}
        while queue:
            state = queue.pop()
            row = np.zeros(width, dtype=np.int32)
            for letter in range(1, width):
                after = step(state, letter)
                if stem := hit(after, stems=True):
                    after = stem  # whatever follows a stem, the word stays a hit
                if after not in numbers:
                    numbers[after] = len(numbers)
                    ends[numbers[after]] = stem or hit(after, stems=False)
                    if stem:
                        table[numbers[after]] = np.full(width, numbers[after], np.int32)
                    else:
                        queue.append(after)
                row[letter] = numbers[after]
            table[numbers[state]] = row
        self.table = np.array([table[k] for k in range(len(numbers))])
        self.term = np.array([ends[k][1] if ends[k] else -1 for k in range(len(numbers))])
        self.edits = np.array([ends[k][0] if ends[k] else 0 for k in range(len(numbers))])

    def hits(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the words start that are terms, which terms, with how many edits, and where all words start. text is in lower case."""
        letters = self.classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        letters = np.append(letters, 0)
        starts = np.flatnonzero((letters > 0) & (np.append(0, letters[:-1]) == 0))
        at, state, ended = starts, np.ones(len(starts), dtype=np.int32), []
        place = starts
        while len(at):
            letter = letters[at]
            over = letter == 0
            good = over & (self.term[state] >= 0)
            ended.append((place[good], state[good]))
            state = self.table[state, letter]
            alive = ~over & (state > 0)
            at, state, place = at[alive] + 1, state[alive], place[alive]
        where = np.concatenate([p for p, _ in ended]) if ended else np.zeros(0, np.int64)
        states = np.concatenate([s for _, s in ended]) if ended else np.zeros(0, np.int64)
        return where, self.term[states], self.edits[states], starts


def context_weight(text: str, at: int) -> float:
    """How much a term at this place counts, from the line and words around it."""
    before = text[max(0, at - 4 * WINDOW_CHARS) : at].rpartition("\n")[2]
    after = text[at : at + WINDOW_CHARS]
    opened = sum(before.count(q) for q in QUOTES) % 2 == 1
    if opened and any(q in after for q in QUOTES):
        return QUOTED
    return REPORTED if REPORTING.search(before[-WINDOW_CHARS:]) else 1.0


def _count_hits(spark: SparkSession, docs: DataFrame, lexicon: dict[str, tuple[bool, float]], *carry: str | Column) -> DataFrame:
    """carry columns and, from each whole text, innocent (the chance that no certain hit is abuse), doubtful (the weight of
    the other hits), n_words and n_terms (all hits)."""
    shared = spark.sparkContext.broadcast(TermAutomaton(lexicon))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            innocent, doubtful = np.ones(batch.num_rows), np.zeros(batch.num_rows)
            n_words, n_terms = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64)
            for rows, pieces in text_pieces(batch.column(batch.num_columns - 1).to_pylist()):
                text = "\n".join(pieces)
                begins = np.cumsum([0] + [len(p) + 1 for p in pieces])
                *found, starts = automaton.hits(text)
                np.add.at(n_words, rows, np.diff(np.searchsorted(starts, begins)))
                for at, term, edits in zip(*found):
                    row = rows[int(np.searchsorted(begins, at, side="right")) - 1]
                    weight = context_weight(text, int(at)) * (MISSPELT if edits else 1.0)
                    if automaton.precision[term] >= CERTAIN:
                        innocent[row] *= 1 - automaton.precision[term] * weight
                    else:
                        doubtful[row] += weight
                    n_terms[row] += 1
            results = {"innocent": innocent, "doubtful": doubtful, "n_words": n_words, "n_terms": n_terms}
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, results.values())], names=[*batch.schema.names[:-1], *results])

    rows = docs.select(*carry, "text")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}innocent double, doubtful double, n_words long, n_terms long")


def learn_density(spark: SparkSession, docs: DataFrame, labels: DataFrame, lexicon: dict[str, tuple[bool, float]], max_texts: int = 3000) -> Density | None:
    """How densely the texts that learn_lexicon draws hold doubtful terms; None if that doesn't tell abusive from clean ones."""
    drawn, _, _ = _drawn(labels, max_texts)
    held = _count_hits(spark, docs.select("doc_id", "text").join(drawn, "doc_id"), lexicon, "toxic").filter("doubtful > 0")
    sums = {r["toxic"]: r for r in held.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("doubtful").alias("hits"), F.sum("n_words").alias("words")).collect()}
    if 0 not in sums or 1 not in sums:
        return None
    density = Density(sums[1]["hits"] / sums[1]["words"], sums[0]["hits"] / sums[0]["words"], sums[1]["n"] / sums[0]["n"])
    return density if density.abusive > density.clean else None


def score_toxicity(
    spark: SparkSession, docs: DataFrame, lexicon: dict[str, tuple[bool, float]], *carry: str | Column, density: Density | None = None
) -> DataFrame:
    """carry columns, score (0 to 1) and n_terms (hits) for each row of docs, from its whole text.

    The score is the chance that at least one certain hit is abuse, taking hits
    as independent, or that the text holds doubtful terms as densely as abusive
    texts do, taking their number as Poisson distributed. Without a density
    doubtful terms don't count. Null or empty texts, and all texts under an empty
    lexicon, score 0.
    """
    dense = F.lit(0.0)
    if density:
        evidence = F.col("doubtful") * float(np.log(density.abusive / density.clean)) - F.col("n_words") * (density.abusive - density.clean)
        dense = F.when(F.col("doubtful") > 0, 1 / (1 + F.exp(-evidence) / density.odds)).otherwise(0.0)
    found = _count_hits(spark, docs, lexicon, *carry)
    kept = [c for c in found.columns if c not in ("innocent", "doubtful", "n_words", "n_terms")]
    return found.select(*kept, (1 - F.col("innocent") * (1 - dense)).alias("score"), "n_terms")
