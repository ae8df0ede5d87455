from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from cinestat.llm import exact_dedup

SPACE = re.compile(r"[\x20\x09-\x0D]")


def test_groups_equal_a_plain_grouping(make_docs, odd_rows):
    groups = defaultdict(list)
    for doc_id, text, _ in odd_rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    want = []
    for plain, members in groups.items():
        best = min(members)
        for i, (_, no_id, doc_id) in enumerate(sorted(members)):
            digest = hashlib.sha256(plain.encode()).hexdigest()
            want.append((None if no_id else doc_id, best[2], len(members), i == 0, digest))
    got = exact_dedup.exact_duplicates(make_docs(odd_rows), digest_all=True)
    got = got.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_one_row_of_each_group_stays_with_all_columns(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    left = exact_dedup.drop_exact_duplicates(docs)
    texts = [SPACE.sub("", r.text or "") for r in left.collect()]
    assert left.columns == docs.columns
    assert len(texts) == len(set(texts)) == len({SPACE.sub("", t or "") for _, t, _ in odd_rows})


def test_texts_without_copies_are_not_hashed(make_docs):
    rows = [(1, "same text"), (2, "same  text"), (3, "alone")]
    found = {r.doc_id: r.text_sha256 for r in exact_dedup.exact_duplicates(make_docs(rows)).collect()}
    assert found[3] is None and found[1] == found[2] is not None


def test_empty_table(make_docs):
    assert exact_dedup.drop_exact_duplicates(make_docs([(1, "x")]).limit(0)).count() == 0
