from __future__ import annotations

import hashlib
from collections import defaultdict

from cinestat.llm import lines

SPACE = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def test_common_lines_stay_in_the_last_document_only(make_docs, odd_rows):
    # Made-up lines: common ones, one in other case and spacing, one with capitals outside A-Z, a rare and a short one.
    common, accented, rare = "this line is shared by many documents here", "ÉCOLE " * 8, "only four documents have this line in them"
    rows = [*odd_rows, (200, f"{common}\n\n{common}"), (201, f"a\n  {common.upper()}\t\nb\r\n{common}"), (202, common)]
    rows += [(i, "\n".join([f"own {i}"] * 70 + [common, accented, "short", rare if i < 304 else "-", ""])) for i in range(300, 306)]
    rows += [(310, accented.lower()), (306, "x"), (306, "x"), (None, common)]
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    want = []
    for doc_id, text, *_ in rows:
        all_lines = (text or "").split("\n")
        gone = lambda k: len(k) >= 40 and len(holders[k]) >= 5 and doc_id != max(i for i in holders[k] if i is not None)
        kept = [x for x in all_lines if not gone(key(x))]
        want.append((doc_id, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    got = lines.drop_repeated_lines(make_docs(rows)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert sum(w[2] for w in want) > 10


def test_empty_table(make_docs):
    assert lines.drop_repeated_lines(make_docs([(1, "x")]).limit(0)).count() == 0
