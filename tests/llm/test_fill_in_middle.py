"""Fill-in-middle forms against string slices, and their way back, on made-up rows."""

import hashlib
import random
import re

import pytest

from dermatrix.llm.fill_in_middle import fill_in_middle, rearrange, restore, with_restored_text

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    units = UNITS.findall(text or "")
    n = len(units)
    draws = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[k : k + 8], 16) for k in range(0, 32, 8))
    if doc_id is None or not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text or ""
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_match_string_slices(frame):
    rng = random.Random(2)
    parts = ["a", "word", "é", "日本", " ", "\n", "\t", "\x0b", " ", "<", "<P", "S>", ">", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    texts += [None, "", " ", "<P>", "a <S> b", "one", "long word " * 200_000]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "no id at all", "x", 0), (3, "twice", "x", 0), (3, "twice", "x", 0)]
    got = with_restored_text(fill_in_middle(frame(rows, "doc_id long, text string, output string, n int"))).collect()
    found = sorted([(r.doc_id, r.restored, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got], key=repr)
    assert found == sorted([(i, t or "", *expected(i, t)) for i, t, *_ in rows], key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(frame):
    assert with_restored_text(fill_in_middle(frame([], "doc_id long, text string"))).count() == 0


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_cut_comes_back(form):
    text = "ab <éS> <".encode()
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            assert restore(bytes(rearrange(text, first, second, form)), form) == text
