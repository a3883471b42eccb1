"""Manifest trees against plain hashing; the log holds every node once, in postorder."""

from hashlib import sha256
from zlib import crc32

import pytest

from rebuy.llm.merkle import build_manifest, document_proofs, log_nodes, prove

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(found, at):
    out = []
    for level in found[:-1]:
        run = at // 16 * 16
        out += [d for i, d in enumerate(level[run : run + 16], run) if i != at]
        at //= 16
    return out


def postorder(found):
    def visit(level, at):
        if level:
            for i in range(at * 16, min(at * 16 + 16, len(found[level - 1]))):
                yield from visit(level - 1, i)
        yield found[level][at]

    return list(visit(len(found) - 1, 0))


def plain(rows):
    """(root, {source: levels}, {source: sorted rows}) by hashing level by level."""
    names = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    by_source = {s: sorted((r for r in rows if r.source == s), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))) for s in names}
    trees = {s: levels([leaf(r) for r in by_source[s]]) for s in names}
    return levels([trees[s][-1][0] for s in names]), names, trees, by_source


@pytest.mark.parametrize("builder_levels", [1, 3])
def test_proofs_and_log_match_plain_hashing(spark, builder_levels):
    # Builders of 16 leaves make several rounds out of few rows.
    sizes = {"a": 300, "b": 16, "é": 17, None: 1, "": 257, "z": 2}
    rows = [(i, f"Text {i}\n", "en", s, i, "x") for s, n in sizes.items() for i in range(n)]
    rows += [(None, None, None, "z", None, None), (1, "Text 1\n", "en", "z", 1, "x"), (5, "", "", "b", 0, "x")]
    rows += [(i, "w", None, f"many{i}", 1, None) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sources, top = build_manifest(docs, levels=builder_levels)
    upper, names, trees, by_source = plain(docs.collect())
    want = []
    for place, s in enumerate(names):
        for at, r in enumerate(by_source[s]):
            path = siblings(trees[s], at) + siblings(upper, place)
            want.append((r.doc_id, leaf(r), trees[s][-1][0], upper[-1][0], "".join(path), upper[-1][0]))
    assert sorted(map(tuple, prove(sources, top).collect()), key=repr) == sorted(want, key=repr)
    logged = {}
    for r in log_nodes(sources).collect():
        assert logged.setdefault((r.tree, r.position), r.digest) == r.digest
    assert logged == {("" if s is None else "=" + s, i): d for s in names for i, d in enumerate(postorder(trees[s]))}


def test_changed_documents_are_found(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_proofs(spark, folder).collect()
    assert len(found) == len(texts) and len({r.root for r in found}) == 1
    for r in found:
        changed = crc32(str(r.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in texts[r.doc_id] or "")
        assert r.verified == (not changed) == (r.folded_root == r.root)


def test_an_empty_table_has_an_empty_manifest(spark):
    sources, top = build_manifest(spark.createDataFrame([], SCHEMA))
    assert prove(sources, top).count() == 0 and log_nodes(sources).count() == 0
