from __future__ import annotations

import random
import re
from collections import Counter

from cinestat.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_signals_equal_a_plain_count(make_docs, odd_rows):
    rows = odd_rows + [(90, "a b c a b c d a b", "s"), (91, "a a a a", "s"), (92, "x\n\nx\n x\nx", "s")]
    got = quality.text_signals(make_docs(rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((i, *expected(t))) for i, t, _ in rows)


def test_junk_goes_and_clean_documents_stay(make_docs):
    # Made-up prose, and junk of three kinds made from it.
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(120))
    rows = [(i, prose()) for i in range(60)]
    rows += [(100 + i, prose().replace(" ", "$$$ ")) for i in range(6)]
    rows += [(110 + i, prose().upper().replace(" ", "!! ")) for i in range(6)]
    rows += [(120 + i, prose().replace(" ", " | ")) for i in range(6)]
    rows += [(130, "too short"), (131, "same old words " * 40)]
    docs = make_docs(rows)
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == set(range(60))
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_a_corpus_without_junk_is_kept_whole():
    prior, chance = quality.fit_votes({"2222222": 900, "2222221": 80, "1222222": 20})
    assert all(quality.posterior(v, prior, chance) > 0.5 for v in ("2222222", "2222221", "1222222"))


def test_empty_table(make_docs):
    assert quality.keep_good_documents(make_docs([(1, "x")]).limit(0)).count() == 0
