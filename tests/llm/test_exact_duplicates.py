"""Groups of equal texts against brute force, on small made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from dermatrix.llm import exact_duplicates as op

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text):
    return (text or "").translate(str.maketrans(UPPER, LOWER))


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("run_rows", [3, 100_000])
def test_groups_match_brute_force(spark, frame, keep, best, run_rows):
    rng = random.Random(1)
    texts = ["same"] * 60 + ["Same", "SAME ", None, "", "É", "é", " ", "x" * 300_000, "X" * 300_000]
    texts += [rng.choice("aAbBcC") * rng.randint(1, 4) for _ in range(120)]
    rng.shuffle(texts)
    rows = [(i - 50, t, "x", 1) for i, t in enumerate(texts)]
    docs = frame(rows, "doc_id long, text string, digest string, group_size int").repartition(5)
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[folded(t)].append(i)
    got = {r.doc_id: r for r in op.exact_duplicates(spark, docs, keep, run_rows).collect()}
    assert len(got) == len(rows)
    for i, t, *_ in rows:
        group, r = groups[folded(t)], got[i]
        assert (r.keep_id, r.group_size, r.kept) == (best(group), len(group), i == best(group))
        assert bytes(r.digest) == hashlib.sha256(folded(t).encode()).digest()


def test_missing_and_repeated_ids(spark, frame):
    rows = [(None, "a"), (3, "A"), (None, "b"), (None, "b"), (4, "c"), (4, "c"), (5, "c")]
    got = op.exact_duplicates(spark, frame(rows, "doc_id long, text string")).collect()
    key = str
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got], key=key) == sorted(
        [(None, 3, 2, False), (3, 3, 2, True), *[(None, None, 2, True)] * 2, *[(4, 4, 3, True)] * 2, (5, 4, 3, False)], key=key
    )
    assert op.exact_duplicates(spark, frame([], "doc_id long, text string")).count() == 0


def test_digests_that_begin_alike_stay_apart():
    entries = np.zeros(4, dtype=op._ENTRY)
    entries["a"], entries["d"] = 7, [1, 2, 1, 2]
    entries["id"], entries["named"], entries["rows"] = [5, 4, 3, 9], [1, 1, 1, 0], 1
    run = op.merged(entries)
    assert (run["d"].tolist(), run["id"].tolist(), run["rows"].tolist()) == ([1, 2], [3, 4], [2, 2])
