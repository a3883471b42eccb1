"""Source audits against plain counting, and the transducer against a sorted list."""

import random
import re
from collections import Counter, defaultdict

import pytest

from rebuy.llm.divergence import audit_sources, source_divergence
from rebuy.llm.vocabulary import build_transducer

SCHEMA = "doc_id long, text string, lang string, source string, item string, value int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain(rows):
    words = [(lang or "", source or "", TERM.findall((text or "").translate(SMALL))) for text, lang, source in rows]
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in words:
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    out = []
    for lang in held:
        kept = sorted((t for t, n in held[lang].items() if n >= 3), key=str.encode)
        sources = sorted(s for g, s in counts if g == lang and s is not None)

        def shares(source):
            c, total = counts[lang, source], sum(counts[lang, source][t] for t in kept) + len(kept)
            return [1 + 1_000_000_000 * (c[t] + 1) // total for t in kept]

        p = {s: shares(s) for s in [*sources, None]}
        for s in sources:
            pairs = [(o, sum((a - b) ** 2 // b for a, b in zip(p[s], p[o]))) for o in sources if o != s]
            terms = [(t, (a - b) ** 2 // b) for t, a, b in zip(kept, p[s], p[None]) if counts[lang, s][t] and a > b]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(found, 1) if part == "pair" or rank <= 200]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"machine_terms": 7, "machine_bytes": 1}])
def test_audit_matches_plain_counting(spark, limits):
    draw = random.Random(5)
    words = ["The", "the", "über", "É", "é", "naïve", "x1y", "a-b", "日本", "zz", "🙂", "don't", *[f"w{chr(97 + i)}{chr(97 + i * 7 % 26)}" for i in range(26)]]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(40))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", "Z", None])) for _ in range(120)]
    rows += [("rare words", "xx", "a"), (None, "xx", "b"), (None, None, None), ("", "en", "only empty"), ("long " * 50_000 + "b" * 30_000, "en", "a")] + [("same text here", "fr", "one")] * 4
    docs = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, audit_sources(docs, **limits).collect())) == plain(rows)


def test_audit_of_a_corpus(spark, data_dir):
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    assert sorted(map(tuple, source_divergence(spark, f"{data_dir}/sf0.001").collect())) == plain(rows)


def test_an_empty_table_has_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ordinals_follow_byte_order():
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abcé", k=draw.randrange(1, 7))).encode() for _ in range(2000)})
    machine = build_transducer(words)
    assert machine.ordinals(words).tolist() == list(range(len(words)))
    others = [w + b"x" for w in words] + [w[:-1] for w in words if w[:-1] not in set(words)]
    assert (machine.ordinals(others) == -1).all()
    # Shared beginnings and ends: far fewer states than letters.
    assert len(machine.ends) < sum(map(len, words)) / 5
