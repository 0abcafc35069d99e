"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dermatrix.llm import words
from dermatrix.llm.chat import conversation_digests, format_conversations, parse_turns
from dermatrix.llm.components import components
from dermatrix.llm.decontamination import mark_leaks
from dermatrix.llm.language import PIECE_CHARS, fit_language_model, identify_language, text_pieces
from dermatrix.llm.line_dedup import dedup_lines
from dermatrix.llm.near_duplicates import near_duplicates, shared_counts, sketch
from dermatrix.llm.packing import cuts, pack_documents
from dermatrix.llm.quality import judge_quality, passes_quality
from dermatrix.llm.sharding import assign_shards
from dermatrix.llm.token_counts import count_by_section, section_tokens
from dermatrix.llm.toxicity import TermAutomaton, context_weight, learn_density, learn_lexicon, score_toxicity

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("l", "n", "rt", "s")]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def corpus(seed=1):
    """Made-up texts: unique ones, exact and near copies, and odd rows."""
    rng = random.Random(seed)
    texts = ["\n".join(sentence(rng, rng.randint(6, 30)) for _ in range(rng.randint(1, 5))) for _ in range(40)]
    for base in texts[:12]:
        for edits in (0, 0, 1, 2, 4):
            parts = base.split(" ")
            for _ in range(edits):
                parts[rng.randrange(len(parts))] = "new" + str(rng.randrange(10**6))
            texts.append(" ".join(parts))
    texts += [None, "", " \n ", "one", "One", "one two three", "é\x01  x", "word " * 3000, "a\nb\n\na"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def shingle_set(text):
    w = split((text or "").translate(FOLD))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_brute_force(spark, frame):
    rows = corpus()
    docs = frame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n_shingles int, component string")
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = near_duplicates(spark, docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(3)
    shared, a, b = (rng.integers(1, 1 << 62, n, dtype=np.uint64) for n in (600, 100, 100))
    x, y = sketch(np.append(shared, a), 1024), sketch(np.append(shared, b), 1024)
    assert abs((x == y).mean() - 0.75) < 0.06
    assert (sketch(a[:1], 64) < np.iinfo(np.uint64).max).all()


def test_shared_counts():
    sets = [np.array(sorted(s), dtype=np.uint64) for s in ({1, 2, 3}, {2, 3, 4}, {9}, {3, 9})]
    assert shared_counts(sets, cells=4)[np.triu_indices(4, 1)].tolist() == [2, 0, 1, 0, 1, 1]


def test_components_of_a_long_path(spark, frame):
    links = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)]
    got = {r.node: r.component for r in components(spark, frame(links, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_quality_measures(frame):
    rows = corpus(2)
    got = {r.doc_id: r for r in judge_quality(frame(rows, "doc_id long, text string"), "doc_id").collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        w = split(text)
        lines = [x for x in (text or "").split("\n") if split(x)]
        grams = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        times = Counter(grams)
        inside = {p for k, g in enumerate(grams) if times[g] > 1 for p in range(k, k + 5)}
        failed = len(w) < 10 or 100 * len(inside) > 20 * len(w)
        expected = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside), failed)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected
        assert not (r.base_failed and r.kept)
    docs = frame([(*row, 0) for row in rows], "doc_id long, text string, kept int")
    assert {r.doc_id for r in docs.filter(passes_quality("text")).collect()} == {i for i, r in got.items() if r.kept}


def test_line_dedup_leaves_no_similar_lines(spark, frame):
    rng, rows = random.Random(44), corpus(4)
    for n in (65, 130, 250, 400):  # long lines: copies with ever more words replaced
        base = [f"w{rng.randrange(5000)}" for _ in range(n)]
        for share in (0.02, 0.08, 0.11, 0.12, 0.2, 0.5):
            line = [f"v{rng.randrange(10**6)}" if rng.random() < share else w for w in base][: n - rng.randrange(n // 20)]
            rows.append((len(rows), " ".join(line)))
    docs = frame([(i, t, [0]) for i, t in rows], "doc_id long, text string, removed_lines array<int>")
    got = {r.doc_id: r for r in dedup_lines(spark, docs).collect()}
    assert len(got) == len(rows)
    seen, removed = [], 0
    for i, text in rows:
        gone = set(got[i].removed_lines or [])
        lines = (text or "").split("\n")
        if text is not None:
            assert got[i].text == "\n".join(x for k, x in enumerate(lines) if k not in gone)
        for k, line in enumerate(lines):
            s = set(split(line.translate(FOLD)))
            similar = [kept for other, kept in seen if 100 * len(s & other) >= 80 * len(s | other)] if s else []
            removed += k in gone
            assert bool(similar) if k in gone else not any(similar)
            if s:
                seen.append((s, k not in gone))
    assert removed > 20


def test_leaks(spark, frame):
    rng = random.Random(5)
    items = [(k, sentence(rng, 20 + k)) for k in range(6)] + [(6, "quite Short"), (7, None), (None, sentence(rng, 20)), (8, " ")]
    cut = items[1][1].split()
    docs = [
        (0, sentence(rng, 900) + " " + items[0][1].upper() + " " + sentence(rng, 50), "a"),
        (1, " ".join([*cut[:-2], "other", "end"]), "b"),  # 15 of 17 shingles
        (2, " ".join(cut[:12]), "c"),
        (3, None, "d"),
        (4, "a quite short text", "e"),
        (5, "quite a short text", "f"),
    ]
    found = mark_leaks(spark, frame(docs, "doc_id long, text string, leaks string"), frame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {0: [0], 1: [1], 2: [], 3: [], 4: [6], 5: []}


def test_language(spark, frame):
    rng = random.Random(6)
    letters = {"xx": "abcdefg", "yy": "efghijk"}  # made-up languages

    def text(lang):
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(20))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 30)]
    model = fit_language_model(frame([*rows, (99, "abc", None), (98, None, "xx")], "doc_id long, text string, lang string"))
    tests = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 20)] + [(100, None, "und"), (101, "12 !?", "und"), (102, "", "und")]
    got = {r.doc_id: r for r in identify_language(spark, frame(tests, "doc_id long, text string, lang string"), model, "doc_id").collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in tests)
    empty = fit_language_model(frame([], "doc_id long, text string, lang string"))
    assert identify_language(spark, frame(tests[:2], "doc_id long, text string, lang string"), empty, "doc_id").first().lang_pred == "und"


def test_long_texts_are_cut_between_words():
    text = "word " * (PIECE_CHARS // 2)
    pieces = [piece for _, held in text_pieces([text, "x" * (PIECE_CHARS + 5)]) for piece in held]
    assert "".join(pieces) == text + "x" * (PIECE_CHARS + 5)
    assert all(set(p.split()) == {"word"} for p in pieces[:-2]) and max(map(len, pieces)) <= PIECE_CHARS


def test_toxic_terms(spark, frame):
    """The abusive terms here are made up."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(300):
        parts = sentence(rng, 60).split()
        if toxic := i % 3 == 0:
            for term in ("zorgblat", "vexu" + rng.choice("abcdefgh") + "ka"):
                parts.insert(rng.randrange(len(parts)), term)
        rows.append((i, " ".join(parts)))
        labels.append((i, int(toxic)))
    lexicon = learn_lexicon(frame(rows[:200], "doc_id long, text string"), frame(labels, "doc_id long, toxic int"))
    assert {t: whole for t, (whole, _) in lexicon.items()} == {"zorgblat": True, "vexu": False}
    odd = [(900, None), (901, ""), (902, 'He said "zorgblat" to me'), (903, "zorgblaat zorgblt")]
    docs = frame(rows[200:] + odd, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(spark, docs, lexicon, "doc_id").collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, toxic in labels[200:])
    assert got[900] == got[901] == 0 and got[902] < 0.5 < got[903]
    assert learn_lexicon(docs, frame([], "doc_id long, toxic int")) == {}


def test_doubtful_terms_count_by_density(spark, frame):
    """The abusive term is made up. Long clean texts hold it once, abusive texts of the same length often."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(300):
        toxic = i % 3 == 0
        parts = sentence(rng, 300).split()
        for _ in range(8 if toxic else i % 20 == 1):
            parts.insert(rng.randrange(len(parts)), "zorgblat")
        rows.append((i, " ".join(parts)))
        labels.append((i, int(toxic)))
    docs, learnt = frame(rows, "doc_id long, text string"), frame(labels[:200], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, learnt)
    density = learn_density(spark, docs, learnt, lexicon)
    got = {r.doc_id: r.score for r in score_toxicity(spark, docs, lexicon, "doc_id", density=density).collect()}
    assert lexicon["zorgblat"][1] < 0.998 and density.abusive > 4 * density.clean
    assert all((got[i] >= 0.5) == bool(toxic) for i, toxic in labels)
    assert all(r.score == 0 for r in score_toxicity(spark, docs, lexicon, "doc_id").collect())


def test_automaton_matches_edit_distance():
    terms = {"grumble": (True, 1.0), "tidy": (True, 1.0)}
    automaton = TermAutomaton(terms)

    def near(a, b):
        if a == b:
            return True
        edits = {b[:i] + b[i + 1 :] for i in range(len(b))} | {b[:i] + c + b[j:] for i in range(len(b) + 1) for j in (i, i + 1) for c in "abdegilmrtuyz"}
        return a in edits

    rng = random.Random(8)
    for _ in range(800):
        word = list(rng.choice(list(terms)))
        for _ in range(rng.randint(0, 2)):
            k = rng.randrange(len(word))
            word[k : k + rng.randint(0, 1)] = rng.choice(["", "z", "a", "mm"])
        word = "".join(word)
        expected = near(word, "grumble") or word == "tidy"
        assert (len(automaton.hits(word)[0]) == 1) == expected, word
    assert context_weight('a "grumble" b', 3) < context_weight("a grumble b", 2)


def test_token_counts(frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(i, t) for i, t in corpus(9) if t != "word " * 3000]
    docs = frame(rows, "doc_id long, text string")
    from dermatrix.llm.token_counts import SpanEncoder

    encoder, totals = SpanEncoder(path), defaultdict(int)
    for r in section_tokens(docs, path).collect():
        totals[r.doc_id] += r.n_tokens
    assert all(totals[i] == (len(encoder.token_ends(t)) if t else 0) for i, t in rows)
    spaced = [f"a{' ' * n}b" for n in (9_999, 10_000, 10_001, 1_500_000)] + ["\n" * 1_500_000]
    assert all(encoder.token_ends(text)[-1] == len(text) for text in spaced)
    plain = encoder.encoding.encode_ordinary(spaced[2])  # short enough to need no cut
    assert encoder.token_ends(spaced[2]).tolist() == np.cumsum(encoder.bytes[plain]).tolist()
    ends, starts, stops = np.array([3, 6, 10]), np.array([0, 5, 7]), np.array([5, 7, 9])
    assert count_by_section(ends, starts, stops, "most").tolist() == [2, 0, 1, 0]
    assert count_by_section(ends, starts, stops, "first").tolist() == [2, 1, 0, 0]
    named = frame([(1, "ab cd", [(3, 5)])], "doc_id long, text string, parts array<struct<start: int, end: int>>")
    assert [(r.section, r.n_tokens) for r in section_tokens(named, path, sections="parts").collect()] == [(0, 1), (None, 1)]
    with pytest.raises(ValueError):
        section_tokens(docs, path, rule="half")


def test_packing_holds_every_token_once(frame):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = corpus(10) + [(1000, "It's 12,5 <|endoftext|>. É ẞ İ ΑΣ. a\x1cb 日本語。 don't, we'll")]
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(frame(rows, "doc_id long, text string"), path).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, dtype="<u4").tobytes()) and r.length == len(r.token_ids)
        docs[r.doc_id][r.start] = r.token_ids
        sequences[r.sequence_id][r.offset] = r.length
    for i, text in rows:
        ids = [x for _, part in sorted(docs[i].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held.items()):
            assert offset == at
            at += length
        assert at <= 2048
    assert all(sum(cuts(n)) == n for n in range(1, 6000))


def test_shards_fit_their_limit(spark, frame):
    rows = corpus(11) + [(5, "x" * 9000), (5, "same key"), (None, "no key"), (None, None)]
    got = assign_shards(spark, frame(rows, "doc_id long, text string"), limit=2000).collect()
    assert len(got) == len(rows)
    held = defaultdict(list)
    for r in got:
        held[r.shard].append(r)
    for shard in held.values():
        total = sum(r.row_bytes for r in shard)
        assert total == shard[0].shard_bytes and len(shard) == shard[0].shard_rows
        assert total <= 2000 or len(shard) == 1
    assert assign_shards(spark, frame([], "doc_id long, text string")).count() == 0


def test_conversations_round_trip(frame):
    """The turns are made up, some to break the template."""
    turns = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"),
        (1, 2, "user", "<\\|im_end|> <\\\\| <| \\ $1"),
        (1, 3, "assistant", None),
        (1, 3, "assistant", "é\n"),
        (2, 0, "a\\nb\n<|c", ""),
        (2, None, None, "first"),
        (None, 1, "assistant", "x"),
    ]
    data = frame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, formatted string")
    formatted = format_conversations(data)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", parse_turns(formatted["formatted"]).alias("turns")).collect()}
    expected = defaultdict(list)
    for c, t, role, text in sorted(turns, key=lambda x: (x[0] or 0, x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")):
        expected[c].append((role or "", text or ""))
    assert got == expected
    for r in conversation_digests(formatted).collect():
        whole = "".join(f"{a}\n{b}\n" for a, b in expected[r.conv_id])
        trained = "".join(b for a, b in expected[r.conv_id] if a == "assistant")
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_long_words_hash_alike_wherever_they_stand():
    long = b"ab" * (words.BLOCK_BYTES // 2 + 7)
    data = np.frombuffer(b"x " + long + b" y " + long, dtype=np.uint8)
    starts, ends = words.spans(data, np.array([0, len(data)]))
    hashes = words.span_hashes(data, starts, ends)
    assert len(hashes) == 4 and hashes[1] == hashes[3]
