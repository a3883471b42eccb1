"""Prefix hashes against plain string comparison, and neighbours against a sorted list."""

import hashlib
import os
import random

from rebuy.llm.spans import PrefixHashes, document_fingerprints, edited, fingerprint_neighbours, likeness


def test_spans_and_common_lengths_match_strings():
    rng = random.Random(2)
    for _ in range(300):
        a = "".join(rng.choices("abé😀", k=rng.randrange(60)))
        b = a[: rng.randrange(len(a) + 1)] + "".join(rng.choices("ab", k=rng.randrange(20)))
        x, y = PrefixHashes(a), PrefixHashes(b)
        assert x.common(y) == len(os.path.commonprefix([a, b]))
        assert x.common(y, from_end=True) == len(os.path.commonprefix([a[::-1], b[::-1]]))
        i, j = rng.randrange(len(a) + 1), rng.randrange(len(b) + 1)
        n = rng.randrange(min(len(a) - i, len(b) - j) + 1)
        assert x.same(i, y, j, n) == (a[i : i + n] == b[j : j + n])
        assert (x.fingerprint() == y.fingerprint()) == (a == b)


def test_likeness():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    text, other = " ".join(words[:1000]), " ".join(words[1000:])
    near = words[:1000].copy()
    for i in range(50, 1000, 100):
        near[i] = "x"
    score = lambda a, b: likeness(PrefixHashes(a), PrefixHashes(b))
    assert score(text, text) == score("", "") == 1 and score(text, "") == score("", text) == 0
    assert score(text, other) < 0.05 and 0.75 <= score(text, edited(text, other)) < 0.8
    assert score(text, " ".join(near)) > 0.85


def plain_likeness(a, b):
    """Common start and end, then all places that equal spans of 24 characters cover, by slicing."""
    start = len(os.path.commonprefix([a, b]))
    most = min(len(a), len(b)) - start
    end = min(most, len(os.path.commonprefix([a[::-1], b[::-1]])))
    x, y = a[start : len(a) - end], b[start : len(b) - end]

    def places(s, t):
        return len({i + k for i in range(len(s) - 23) if s[i : i + 24] in t for k in range(24)})

    return (start + end + min(places(x, y), places(y, x))) / max(len(a), len(b), 1) if a or b else 1.0


def test_likeness_matches_slicing_under_scattered_edits():
    rng = random.Random(8)
    text = "".join(rng.choices("abcdefghij ", k=4800))
    for every in (47, 90, 25, 24, 10):
        changed = "".join("#" if i % every == every - 1 else c for i, c in enumerate(text))
        found = likeness(PrefixHashes(text), PrefixHashes(changed))
        assert abs(found - plain_likeness(text, changed)) < 1e-9
        assert found > 0.95 if every >= 47 else True
    spread = "".join("#" if rng.random() < 0.02 else c for c in text)
    assert likeness(PrefixHashes(text), PrefixHashes(spread)) > 0.8
    for a, b in ((text[:300], text[:300] * 4), (text, text[2400:] + text[:2400]), (text[:500], text[900:1300]), ("", text[:40])):
        assert abs(likeness(PrefixHashes(a), PrefixHashes(b)) - plain_likeness(a, b)) < 1e-9


def want(rows):
    texts = [t or "" for _, t in rows]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        changed = edited(texts[i], texts[(i + 1) % len(rows)])
        out.append((doc_id, len(texts[i]), hashlib.sha256(changed.encode()).hexdigest()))
    return out


def test_neighbours_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    found = document_fingerprints(spark, folder).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == want(rows)
    assert all(0.74 < r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found if r.n_chars)


def test_odd_rows(spark):
    schema = "doc_id long, text string, n_chars string, fingerprint int"
    rows = [(None, "first of all"), (1, None), (2, "four"), (3, ""), (9, "é😀xyzabc")]
    found = fingerprint_neighbours(spark.createDataFrame([(*r, "x", 1) for r in reversed(rows)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_chars, r.edited_sha256) for r in found) == [(i or 0, n, s) for i, n, s in want(rows)]
    one = fingerprint_neighbours(spark.createDataFrame([(5, "abcd", "x", 1)], schema)).collect()
    assert [(r.near_next, r.edited_sha256) for r in one] == [(1.0, hashlib.sha256(b"abca").hexdigest())]
    assert fingerprint_neighbours(spark.createDataFrame([], schema)).count() == 0
    assert fingerprint_neighbours(spark.createDataFrame([(7, "same", "x", 1)] * 9, schema).repartition(3)).count() == 9
