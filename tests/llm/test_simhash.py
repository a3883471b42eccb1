"""Near-duplicate groups against all pairs, and the guarantee of the masks."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rebuy.llm.components import connected_components
from rebuy.llm.simhash import covering_masks, fingerprint, group_near_duplicates, keep_one_of_each, link_bucket, near_links

WORDS = "a few plain words to build short and long texts from by chance".split()


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("text", [None, "", " \n", "One", "Two words", "É A\x0bb\x1cc d", "a b c " * 500])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("kept", [0, 0xFFFF0000FFFF0000])
def test_some_mask_hides_any_three_bits(kept):
    masks, rng = [m % 2**64 for m in covering_masks(3, kept=kept)], random.Random(1)
    free = [i for i in range(64) if not kept >> i & 1]
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(free, 3))
        assert any(not m & bits for m in masks)
    assert all(m & kept == kept and m != kept for m in masks)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "Same text here now", "same TEXT here now"]
    for _ in range(25):
        words = rng.choices(WORDS, k=300)
        texts.append(" ".join(words))
        for _ in range(3):
            words = words.copy()
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r.component_id for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, simhash string")).collect()}
    assert got == dict(enumerate(plain_groups([plain_fingerprint(t) for t in texts])))
    assert len(set(got.values())) < len(texts) - 20


def test_large_buckets_are_split_without_losing_links(spark):
    base = 0x0123456789ABCDEF
    near = {base ^ (1 << a | 1 << b) for a in range(63) for b in range(63)} | {base ^ (1 << a | 1 << b | 1 << 62) for a in range(60) for b in range(a)}
    far = {base ^ 0x7FFFFFFF00000000, base ^ 0x7FFFFFFF00000001}
    prints = spark.createDataFrame([(p,) for p in near | far], "simhash long")
    roots = {r.node: r.root for r in connected_components(near_links(prints)).collect()}
    assert {roots[p] for p in near} == {min(near)}
    assert {roots[p] for p in far} == {min(far)}


def test_large_buckets_that_agree_on_the_highest_bit(spark):
    mask = next(m for m in covering_masks(3) if m < 0)
    hidden = [i for i in range(64) if not mask >> i & 1][:13]
    crowd = {sum(1 << bit for n, bit in enumerate(hidden) if i >> n & 1) for i in range(5000)}
    apart = sum(1 << i for i in range(63) if mask >> i & 1)
    prints = spark.createDataFrame([(p,) for p in crowd | {apart, apart ^ 7}], "simhash long")
    roots = {r.node: r.root for r in connected_components(near_links(prints)).collect()}
    assert roots == {p: 0 for p in crowd} | {p: min(apart, apart ^ 7) for p in (apart, apart ^ 7)}


def test_bucket_links_are_few():
    prints = np.array([0, 1, 3, 7, 15, 31, 63, 2**40, -1], dtype=np.int64)
    links = link_bucket(prints, 1)
    assert len(links) == 7 and set(links["b"]) == {0}


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (900, 901), (901, 900)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(chain).collect()}
    assert roots == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_empty_tables_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, extra int"
    assert group_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "one two three four", "en", "s", 18, 1)] * 3 + [(None, "something else entirely", None, None, None, None), (0, "one two three four", "en", "s", 18, 1)]
    docs = spark.createDataFrame(rows, schema)
    assert sorted(-1 if r.component_id is None else r.component_id for r in group_near_duplicates(docs).collect()) == [-1, 0, 0, 0, 0]
    kept = keep_one_of_each(spark, docs, "")
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 0), (True, None)]
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
