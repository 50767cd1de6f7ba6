"""Each corpus operator against a plain version, a round trip or held-out accuracy.

All texts are made up for the tests. They include nulls, empty texts, repeated rows and
repeated ids, and the tables carry columns whose names the operators use themselves.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from varejo.llm import (content_sort, decontamination, language, near_duplicates, packing, repeated_passages,
                        site_lines, suffix_runs, token_counts, web_archive)
from varejo.llm.fm_index import FMIndex
from varejo.llm.main_text import main_text

WORDS = "alpha beta gamma delta river stone Light cloud north éclair über 12 seven tree".split()


def made_up_docs() -> list[tuple]:
    pick = random.Random(5)
    texts = [" ".join(pick.choices(WORDS, k=pick.choice((3, 40, 160)))) for _ in range(60)]
    near = texts[1:20]
    texts += [t.replace(" ", "  ", 1) for t in near[:4]] + [t + " tail" for t in near] + texts[:6]
    texts += [None, "", " ", "one two", "word " * 3000, texts[3][:500] + "…" + texts[4]]
    rows = [(k, t, "abc"[k % 3] if k % 7 else None, "x", k) for k, t in enumerate(texts)]
    return rows + [rows[0], (None, texts[2], None, "x", 0), (5, texts[9], "a", "x", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), "doc_id long, text string, source string, kept string, root long").repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_exact_duplicates(docs, rows):
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    for keep, best in (("smallest", min), ("largest", max)):
        found = content_sort.exact_duplicates(docs, keep=keep).collect()
        expected = Counter((i, best(x for x in ids if x is not None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                           for t, ids in groups.items() for i in ids)
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
        assert Counter(r.text_sha256 for r in found if r.kept) == dict.fromkeys((r.text_sha256 for r in found), 1)
    left = content_sort.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_near_duplicates(docs, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(lower))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[top(a)] = top(b)
    least: dict[int, int] = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(k)] = min(doc_id, least.get(top(k), doc_id))
    expected = Counter((i, len(s), least.get(top(k))) for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True)))
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("n", [300, 1200])
def test_texts_from_a_template_are_told_apart_without_comparing_all(spark, n):
    """Texts that share most of a template, among them pairs of near copies."""
    pick = random.Random(n)
    template = [f"t{k}" for k in range(420)]
    texts = [template + [f"x{k}y{j}" for j in range(180)] for k in range(n)]
    for k in range(0, n, 10):  # every tenth one is nearly the one after it
        texts[k] = texts[k + 1][:-pick.randrange(1, 60)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {k: k - 1 if k % 10 == 1 else k for k in range(n)}
    signed = near_duplicates.signed(docs, "doc_id", "text").select(F.col("set_key").alias("node"), "signature", "text_mark", F.col("doc_id").alias("first_id"))
    nodes = near_duplicates.stored(signed, "template-nodes")
    crowd = near_duplicates.neighbours(near_duplicates.forest(nodes)).where("b is null").select("a").distinct()
    sets = near_duplicates.full_sets(docs, nodes, "doc_id", "text")
    alone = nodes.select("node", F.col("node").alias("root"))
    assert near_duplicates.crowded_pairs(crowd, alone, sets, nodes).count() < n


def test_seekers_find_their_components(spark):
    """Made-up sets: one seeker has a link to both components of the crowd, one to none."""
    sets = {b"s1": range(100), b"s2": range(900, 1000), b"c1": range(10, 110), b"c2": range(12, 112), b"d1": range(-10, 90), b"e1": range(40, 140)}
    shingles = spark.createDataFrame([(bytearray(k), bytearray(np.array(v, np.int64).astype(np.uint64).tobytes())) for k, v in sets.items()],
                                     "node binary, shingles binary").coalesce(1)
    crowd = spark.createDataFrame([(bytearray(k),) for k in sets if k[:1] != b"s"], "a binary")
    roots = spark.createDataFrame([(bytearray(b"c1"), bytearray(b"c1")), (bytearray(b"c2"), bytearray(b"c1"))], "node binary, root binary")
    seekers = spark.createDataFrame([(bytearray(b"s1"),), (bytearray(b"s2"),)], "a binary")
    found = near_duplicates.searched(seekers, crowd, roots, shingles, 75).collect()
    assert sorted((bytes(r.a), bytes(r.b)[:1]) for r in found) == [(b"s1", b"c"), (b"s1", b"d")]


def test_numerals_are_no_words():
    assert language.words_of("½ ² Ⅷ 12 a1b 一二 é_x") == ["a", "b", "一二", "é", "x"]


def without_repeats(rows, length):
    texts = [t.encode() for _, t in rows]
    seen = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone[p:p + length] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        expected[doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    return expected


@pytest.mark.parametrize("length", [60, 400])
def test_repeated_passages(docs, rows, length):
    assert Counter(map(tuple, repeated_passages.remove_repeated_passages(docs, length).collect())) == without_repeats(rows, length)


@pytest.mark.parametrize("length", [60, 400])
def test_passage_between_many_contexts(spark, docs, rows, length):
    pick = random.Random(8)
    passage = " ".join(pick.choices(WORDS, k=130))
    around = [" ".join(str(pick.random()) for _ in range(30)) for _ in range(80)]
    more = [(1000 + k, f"{a} {passage[:len(passage) - k % 3 * 40]} {b}") for k, (a, b) in enumerate(zip(around, around[::-1], strict=True))]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string")).repartition(5)
    found = repeated_passages.anchor_rows(table.select(F.col("text").cast("binary").alias("text_key"), F.coalesce("text", F.lit("")).alias("text")), length)
    kept, common = repeated_passages.split_anchors(found, 10)
    assert common and max(row["count"] for row in kept.groupBy("key").count().collect()) <= 10
    result = repeated_passages.remove_repeated_passages(table, length, most=10)
    assert Counter(map(tuple, result.collect())) == without_repeats(rows + more, length)


def test_merged_runs_are_sorted_and_know_their_prefixes():
    pick = random.Random(3)
    for _ in range(200):
        runs = [sorted(bytes(pick.choices(b"ab", k=pick.randint(0, 40))) for _ in range(pick.randint(1, 12)))
                for _ in range(pick.randint(1, 7))]
        found = list(suffix_runs.merged([iter(zip(*suffix_runs.front_coded(run), strict=True)) for run in runs]))
        assert [s for _, _, s in found] == sorted(s for run in runs for s in run)
        for (_, _, a), (_, shared, b) in zip(found, found[1:], strict=False):
            assert shared == len(os.path.commonprefix([a, b]))


def test_index_finds_all_occurrences():
    pick = np.random.default_rng(1)
    for _ in range(100):
        text, patterns = pick.integers(1, 5, pick.integers(1, 60)), pick.integers(1, 6, (6, pick.integers(1, 5)))
        index = FMIndex(text)
        for pattern, low, high in zip(patterns, *index.search(patterns), strict=True):
            places = [k for k in range(len(text) - len(pattern) + 1) if (text[k:k + len(pattern)] == pattern).all()]
            assert sorted(index.locate(np.arange(low, high))) == places


def test_benchmark_passages(spark, docs, rows):
    items = [(1, " ".join(rows[3][1].split()[:15])), (2, "one, TWO"), (3, None), (4, "..."), (None, "tail")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")

    def words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    windows = {tuple(w[k:k + 10]): set() for _, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])] |= {str(item)} if item else set()
    expected = Counter()
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        expected[doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    result = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in result) == expected
    clean = decontamination.remove_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert not any(r.n_hit for r in decontamination.find_benchmark_passages(clean, benchmark.where("item_id = 2")).collect())


def test_token_counts(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    odd = [None, "", " ", " a", "a  b ", "a\n b", "▁ a▁b", "<s> hi </s>", "x\0space"]
    assert token_counts.counter(path).count(odd) == [len(model.encode(t or "")) for t in odd]
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()) == expected


@pytest.mark.parametrize("mixture", [None, {"a": 3, "b": 1}])
def test_packing(docs, mixture):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [None, "", " ", "  a", "a\n b\t c", "x <|endoftext|> y", "it's  we'll", "a　 b   c"]
    codes = [np.frombuffer(x, "<u2").tolist() for x in packing.Encoder(path, 0).encode(odd)]
    assert codes == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in odd]
    pieces = packing.pack(docs, path, mixture=mixture, sequence_tokens=64, window_tokens=640, with_ids=True).collect()
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    at = 0
    for piece in pieces:  # no gap, no overlap
        assert divmod(at, 64) == (piece.sequence_id, piece.offset) and piece.ids_crc32 == zlib.crc32(piece.ids)
        at += piece.length
    whole = Counter(tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect())
    assert at == sum(len(ids) * n for ids, n in whole.items())
    if mixture is None:
        first = Counter()
        for piece in pieces:
            if piece.sequence_id < 20:
                first[piece.source] += piece.length
        totals = Counter()
        for piece in pieces:
            totals[piece.source] += piece.length
        assert all(abs(first[s] / 1280 - totals[s] / at) < 0.01 for s in totals)


def test_archives_round_trip(spark, scratch):
    # Made-up pages: equal payloads, an empty and a null one, a repeated row, a null id.
    pages = [(1, "http://a/x", "<p>é\r\n\r\nWARC/1.1</p>"), (2, "http://b", "same"), (3, None, "same"), (2, "http://b", "same"),
             (4, "u", ""), (5, "u\n", None), (None, "v", "same")]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w")
    found = web_archive.resolve_revisits(web_archive.read_archives(spark, f"{scratch}/w")).collect()
    digest = {i: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode() for i, _, t in pages}
    assert sorted((r.page_id or "", r.record_type, r.refers_to or "") for r in found) == [
        ("", "revisit", "2"), ("1", "response", ""), ("2", "response", ""), ("2", "revisit", "2"), ("3", "revisit", "2"),
        ("4", "response", ""), ("5", "revisit", "4")]
    assert all(r.payload_digest == digest[int(r.page_id) if r.page_id else None] for r in found)


def test_site_lines(spark):
    pages = [(k, "h" if k < 10 else "other", f"Menu\nown {k}\n\nMenu") for k in range(12)] + [(99, "h", None), (98, None, "Menu")]
    found = {r.page_id: r for r in site_lines.drop_site_boilerplate(
        spark.createDataFrame(pages, "page_id long, host string, text string")).collect()}
    assert found[3].text == "own 3\n" and found[3].n_dropped == 2
    assert found[11].text == "own 11\n" and found[99].text is None and found[98].text == "Menu"


def test_site_lines_of_small_hosts(spark):
    pages = [(k, "three", f"Menu\nown {k}") for k in range(3)] + [(3, "one", "Menu\nown 3")]
    pages += [(k, "copies", "Menu\ncopied") for k in (4, 5)] + [(6, "copies", "Menu\nown 6")]
    found = site_lines.drop_site_boilerplate(spark.createDataFrame(pages, "page_id long, host string, text string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        0: "own 0", 1: "own 1", 2: "own 2", 3: "Menu\nown 3", 4: "copied", 5: "copied", 6: "own 6"}


def test_main_text():
    menu = "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>"
    body = "<article><h1>A  title</h1><p>First &amp; <b>bold</b> text that is long enough.<p>Second<br>part.</article>"
    page = (f"<html><head><title>t</title><script>x='</p>'</script></head><body>{menu}<div class='ad'>Buy this now please</div>"
            f"{body}<div id='comments'><p>A reader's long comment on this article.</p></div><footer>Foot</footer></body></html>")
    assert main_text(page) == "A title\nFirst & bold text that is long enough.\nSecond part."
    assert [main_text(x) for x in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]


def test_main_text_inside_marked_wrappers():
    text = "The only long paragraph of this page, which says what it is about."
    for name in ("layout has-sidebar", "page header-fixed", "widget"):
        for inner in (f"<article><p>{text}</article>", f"<p>{text}"):
            page = f"<body><div class='{name}'>{inner}</div><div class='site-footer'>Foot</div><div id='sidebar'>Side</div></body>"
            assert main_text(page) == text
    comments = "<div id='comments'>" + f"<article class='comment-body'><p>{text * 3}</article>" * 3 + "</div>"
    assert main_text(f"<body><article><p>{text}</article>{comments}</body>") == text
    assert main_text(f"<body><div><p>{text}</div>{comments}</body>") == text


def test_main_text_after_an_open_head():
    head = "<!DOCTYPE html><html><head><meta charset=utf-8><title>t</title><style>p{}</style>\n"
    for start in ("<body><p>", "<p>", "<img src=a>", ""):
        assert main_text(f"{head}{start}All the text of a page.") == "All the text of a page."


def test_languages(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    unseen = language.held_out(F.col("doc_id"))
    model = language.fit_language_model(docs.where(~unseen), train_docs=400)
    found = language.identify_languages(docs.where(unseen), model).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "the " * 50_000)], "doc_id int, text string")
    assert [r.lang_pred for r in language.identify_languages(odd, model).orderBy("doc_id").collect()] == ["und"] * 3 + ["en"]
    assert language.keep_identified(odd, model).count() == 1


def test_a_rare_language_is_learned(spark):
    pick = random.Random(4)
    rare = "zorvik quxati wexuja jyqozu".split()
    rows = [(k, " ".join(pick.choices(WORDS, k=30)), "common") for k in range(3000)]
    rows += [(3000 + k, " ".join(pick.choices(rare, k=30)), "rare") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, train_docs=20)
    found = language.identify_languages(docs.where("doc_id >= 2990"), model).collect()
    assert all(r.lang_pred == ("rare" if r.doc_id >= 3000 else "common") for r in found)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert content_sort.exact_duplicates(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert language.identify_languages(docs, language.train([], [])).where("lang_pred != 'und'").count() == 0
