from __future__ import annotations

import hashlib
import zlib

import pytest

from cinestat.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(digests):
    """The top digest and, for each leaf, its (before, after) siblings from the leaf up."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 8] for i in range(0, len(digests), 8)]
        for path, place in zip(paths, at):
            run, k = runs[place // 8], place % 8
            path.append(("".join(run[:k]), "".join(run[k + 1 :])))
        at, digests = [p // 8 for p in at], [sha("".join(run)) for run in runs]
    return digests[0], paths


def plain_manifest(leaves):
    """(doc_id, leaf, subroot, root, path) of leaves (doc_id, lang, leaf)."""
    by_lang = {}
    for doc_id, lang, leaf in sorted(leaves, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, r[2])):
        by_lang.setdefault(lang, []).append((doc_id, leaf))
    trees = [plain_tree([leaf for _, leaf in rows]) for rows in by_lang.values()]
    root, tops = plain_tree([top for top, _ in trees])
    return [
        (doc_id, leaf, top, root, path + above)
        for rows, (top, paths), above in zip(by_lang.values(), trees, tops)
        for (doc_id, leaf), path in zip(rows, paths)
    ]


def rows_of(found):
    return sorted(
        ((r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in found.collect()), key=repr
    )


@pytest.mark.parametrize("levels", [2, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 9, "de": 1, "en": 700, "fr": 8, "it": 64, "nl": 65, "pl": 2, "pt": 3, "ru": 5, "ß": 7}
    leaves = [(i * 7 % n, lang, sha(f"{lang} {i}")) for lang, n in sizes.items() for i in range(n)]
    leaves += [(None, "en", sha("x")), (None, "en", sha("y")), (5, "en", sha("x")), (5, "en", sha("x"))]
    table = spark.createDataFrame(leaves, "doc_id long, lang string, leaf string").repartition(5)
    found = merkle.with_proofs(table)
    assert rows_of(found) == sorted(plain_manifest(leaves), key=repr)
    assert found.filter(merkle.folded(found["leaf"], found["path"]) != found["root"]).isEmpty()


def test_single_document_is_its_own_root(spark):
    table = spark.createDataFrame([(1, None, "aa")], "doc_id long, lang string, leaf string")
    assert rows_of(merkle.with_proofs(table)) == [(1, "aa", "aa", "aa", [])]


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.with_proofs(table).count() == 0


def test_clashing_columns_come_along(spark):
    table = spark.createDataFrame([(1, "en", "aa", 5, 6)], "doc_id long, lang string, leaf string, rank int, tree int")
    row = merkle.with_proofs(table).first()
    assert (row["rank"], row["tree"], row["root"]) == (5, 6, "aa")


def test_changed_documents_fail(make_docs, odd_rows, tmp_path):
    odd_docs = make_docs(odd_rows)
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = merkle.verified_manifest(odd_docs.sparkSession, str(tmp_path)).collect()
    leaves = [(r.doc_id, r.lang, plain_leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text)) for r in odd_docs.collect()]
    want = [(i, leaf, top, root, sha("".join(a + b for a, b in path))) for i, leaf, top, root, path in plain_manifest(leaves)]
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    # The texts hold capital letters, so exactly the changed ones fail, blank and null texts aside.
    same = {i for i, text, *_ in odd_rows if text == (text and text.translate({c: c + 32 for c in range(65, 91)}))}
    assert {r.doc_id for r in got if not r.verified} == {
        r.doc_id for r in got if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.doc_id not in same
    }
