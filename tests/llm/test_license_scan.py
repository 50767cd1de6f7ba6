"""License scans against every possible passage. Texts and most notices are made up."""

from __future__ import annotations

import random
import re

import pytest

from varejo.llm import license_scan

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_notices(text, label, notice, percent):
    """The stretches of ``text`` covered by matching passages, looking at all of them."""
    words, sought = words_of(text), words_of(notice)
    different, longest = set(sought), len(sought) + len(sought) // 4
    found = []
    for start in range(len(words)):
        passage = words[start:start + longest]
        if words[start] in different and 100 * len(different & set(passage)) >= percent * len(different):
            end = start + max(k for k, w in enumerate(passage) if w in different) + 1
            share = len(different & set(passage)) / len(different)
            if found and start < found[-1][2]:
                found[-1][2:] = [end, max(share, found[-1][3])]
            else:
                found.append([label, start, end, share])
    return [(label, start, end - start, share) for label, start, end, share in found]


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_passages_equal_those_of_a_full_search(spark, percent):
    pick = random.Random(percent)
    notices = [("long", "a b c d e f g h a b"), ("short", "B c Ünd"), ("one", "h"), ("none", "--"), ("common", "a a b a c a")]
    phrases = {"pair": "a b", "twice": "a a", "empty": "!"}
    texts = [" ".join(pick.choices("a b c d e f g h ünd x y z. Ünd A".split(), pick.choice([range(14, 0, -1), [1] * 14]), k=k))
             for k in (1, 2, 5, 9, 30, 30, 80, 400) for _ in range(6)]
    texts += [None, "", "...", "a", "a b c d e f g h a b", "x" * 5000 + " a b"]
    rows = [(k, t, 0, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, n_words int, label string").coalesce(2)
    found = license_scan.scan_licenses(docs, phrases, notices, percent).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        text = texts[r.doc_id]
        words = words_of(text)
        assert r.n_words == len(words)
        assert [(x.label, x.first_word) for x in r.phrases] == sorted(
            ((label, k) for label, p in phrases.items() for k in range(len(words))
             if words_of(p) and words[k:k + len(words_of(p))] == words_of(p)), key=lambda x: (x[1], x[0]))
        expected = [x for label, notice in notices if words_of(notice) for x in plain_notices(text, label, notice, percent)]
        assert [tuple(x) for x in r.notices] == sorted(expected, key=lambda x: (x[1], x[0])), text


def test_known_notices(spark):
    mit = license_scan.NOTICES[0][1]
    texts = ["Some code. " + mit.replace("free of charge", "gratis") + " and more", "Released under the MIT License.",
             "Licensed under the Apache License,\nVersion 2.0 for all", "Licensed under CC BY-NC 4.0.",
             "This work is licensed under the GNU General Public License, version 3.",
             "This work is licensed under the GNU General Public License, version 2.", "We have no license to sell the software."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {x.label for x in (*r.phrases, *r.notices)} for r in license_scan.scan_licenses(docs).collect()}
    assert [found[k] for k in range(len(texts))] == [{"mit"}, {"mit"}, {"apache-2"}, {"cc-by-nc"}, {"gpl-3"}, set(), set()]


def test_no_texts(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
