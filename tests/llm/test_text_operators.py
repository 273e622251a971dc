"""Operators on texts against plain Python, over small tables with null, empty, repeated and clashing rows."""

import random
import re
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyvault.llm.decontamination import benchmark_passages
from skyvault.llm.fingerprints import fingerprint, likeness, sample_versions, sample_words
from skyvault.llm.html_text import extract_main_text, main_text
from skyvault.llm.languages import detect_languages
from skyvault.llm.languages import train as train_languages
from skyvault.llm.near_duplicates import near_duplicate_groups
from skyvault.llm.subwords import Pieces, encode_and_decode, encode_texts, model_bytes, with_decoded
from skyvault.llm.toxicity import score_toxicity, train
from skyvault.llm.url_filter import judge_urls


def words(draw, n, letters="abcdefghij"):
    return [draw.choice(letters) + draw.choice("xyzéü") + draw.choice(letters) for _ in range(n)]


@pytest.fixture
def texts():
    draw = random.Random(11)
    base = words(draw, 120)
    out = [None, "", "  \n", "one", "One two", "one TWO", " ".join(base)]
    for n in (1, 2, 3, 5, 8, 13):
        changed = list(base)
        for i in draw.sample(range(120), n):
            changed[i] = "new" + str(i)
        out.append(" ".join(changed))
    return out + [" ".join(words(draw, 60)), " ".join(base).upper(), " ".join(base * 50), " ".join(base)]


def test_near_duplicates_match_all_pairs(spark, texts):
    rows = [(i + 3 if i != 8 else None, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string, band int")
    for size, threshold in ((3, 85), (5, 80)):
        sets = []
        for t in texts:
            w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
            sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
        group = list(range(len(texts)))
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
        ids = [r[0] for r in rows]
        want = []
        for i, g in enumerate(group):
            known = [ids[j] for j in range(len(ids)) if group[j] == g and ids[j] is not None]
            least = min(known) if known else None
            want.append((ids[i], len(sets[i]), least, ids[i] is not None and ids[i] == least))
        got = [tuple(r) for r in near_duplicate_groups(docs, size, threshold).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_passages_match_python(spark, texts):
    items = [("b", " ".join(texts[6].split()[10:30])), ("a", "One, two!"), ("a", "One, two!"), (None, texts[6][:80]), ("z", None), ("y", "...")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, items string")

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = {}
    for name, t in items:
        w = split(t)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(name or "")
    for r in benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string")).collect():
        w, hit, names = split(texts[r["doc_id"]]), set(), set()
        for seq, owners in windows.items():
            for i in range(len(w) - len(seq) + 1):
                if tuple(w[i:i + len(seq)]) == seq:
                    hit.update(range(i, i + len(seq)))
                    names |= owners
        assert (r["n_words"], r["items"]) == (len(w), sorted(names))
        assert {i for s in r["hit_spans"] for i in range(s["start"], s["end"])} == hit
    assert benchmark_passages(docs, spark.createDataFrame([], "item_id string, text string")).where("size(items) > 0").count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("net", "", "block")], "host string, path string, verdict string")
    cases = {None: (None, "allow"), "": (None, "allow"), "a.com/x/": (None, "allow"), "http://A.com/x/1?q": ("a.com/x/", "block"),
             "http://b.a.com/x": ("com/", "allow"), "http://ba.com/x/": ("com/", "allow"), "x://net": ("net", "block"), "http://com#/": (None, "allow")}
    urls = spark.createDataFrame([(u, 1, 2) for u in cases] * 2, "url string, k int, best int")
    got = judge_urls(urls, rules).collect()
    assert len(got) == 2 * len(cases) and {(r["url"], r["rule"], r["verdict"]) for r in got} == {(u, *v) for u, v in cases.items()}


def test_main_text(spark):
    article = "<article><header><h1>Title &amp; more</h1><span>by me</span></header><p>First <b>part.<br>Second\n line.<p>Short.</article>"
    page = ('<html><head><title>no</title><script>var a="</p>";</script></head><body class="has-sidebar"><nav><a href=x>menu</a></nav>'
            f'<div class="cookie-notice">accept</div>{article}<div id="comments"><p>I disagree, at some length indeed.</div><footer>(c)</footer>')
    assert main_text(page) == "Title & more\n\nFirst part. Second line.\n\nShort."
    plain = "<ul><li><a>one</a><li><a>two</a></ul><div><p>" + "A long sentence of the text. " * 5 + "</p><p>Yes.</p></div>"
    assert main_text(plain).endswith("Yes.") and "one" not in main_text(plain)
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "", "z"), (1, page, "x")], "page_id long, html string, main_text string")
    assert [len(r["main_text"]) for r in extract_main_text(pages).collect()] == [len(main_text(page)), 0, 0, len(main_text(page))]


def test_main_text_beside_a_very_long_block():
    paragraphs = [f"Paragraph {i}. " + "It has some words. " * 15 for i in range(14)]
    menu = "<ul>" + "<li><a href=x>A page of this site</a>" * 9 + "</ul>"
    for at in (0, 4, 14):
        blocks = [*paragraphs[:at], "Very long. " * 1800, *paragraphs[at:]]
        page = menu + "".join(f"<section><p>{b}</p></section>" for b in blocks) + menu
        assert main_text(page).split("\n\n") == [b.strip() for b in blocks]


STORY = "".join(f"<p>Paragraph {i} tells more of the story, in a few plain words.</p>" for i in range(6))
PLAIN = "\n\n".join(f"Paragraph {i} tells more of the story, in a few plain words." for i in range(6))


@pytest.mark.parametrize("page", [
    f'<div class="share-price-story">{STORY}</div>', f'<div id="search-page"><div class="search">Find it</div>{STORY}</div>',
    f'<form id="aspnetForm"><nav>Menu</nav>{STORY}<div class="share">Tell a friend</div></form>',
    f'<div>{STORY}<form><p>Your name, please</p></form></div>', f'<div><p class="advert">Buy our boats today!{STORY}</div>',
    f'<ul><li class="ad"><ul><li>Buy</li></ul>boats</li></ul><div>{STORY}<p hidden>Nothing</p></div>',
    "<div>" + STORY.replace("tells more", 'tells <span class="share">Share <span>this</span> now!</span><b class="share-price">more</b>') + "</div>",
    f'<article>{STORY}<p class="notice">Sale!</p></article><div class="comments">{STORY * 3}</div>'])
def test_names_of_elements_that_hold_an_article_or_surround_it(page):
    assert main_text(page) == PLAIN


def test_stray_end_tags_take_no_time():
    start = time.perf_counter()
    assert main_text("<div>" * 50_000 + "</section>" * 50_000 + "<p>Text.") == "Text."
    assert time.perf_counter() - start < 10


def test_subwords_match_the_library(spark, texts):
    model = model_bytes()
    pieces = Pieces(model)
    rows = [*texts, "日本語 \x01", "a" * 3000, "\t tab  and   spaces ", "naïve 😀 café"]
    docs = spark.createDataFrame([(t, 1) for t in rows], "text string, token_ids int")
    got = with_decoded(encode_texts(docs, model), model).collect()
    assert [r["token_ids"] for r in got] == [pieces.model.encode(t or "") for t in rows]
    assert [r["decoded"] for r in got] == [t or "" for t in rows]
    assert encode_and_decode(docs, model).collect() == got


def test_best_path_of_a_unigram_model():
    pieces = Pieces(model_bytes(), unigram=True)    # the same pieces with made-up log probabilities
    draw = random.Random(2)
    pieces.score = {p: -draw.random() * 9 - 1 for p in pieces.score}
    pieces.unknown_score = -20
    for word, ids in pieces.encode_words(["▁thing", "▁think", "▁the", "thin"]).items():
        cuts = [[word[a:b] for a, b in zip((0, *c), (*c, len(word)), strict=True)] for n in range(len(word)) for c in combinations(range(1, len(word)), n)]
        best = max((c for c in cuts if all(p in pieces.score for p in c)), key=lambda c: sum(pieces.score[p] for p in c))
        assert ids == [pieces.number[p] for p in best]


def test_toxicity_of_held_out_rows(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(words(draw, 40) + ["vilething"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity int")
    model = train(docs, docs.select("doc_id", F.col("toxicity").alias("label")).where("doc_id % 3 <> 1"))
    scored = score_toxicity(docs.unionByName(spark.createDataFrame([(None, None, 0), (1000, "", 0)], docs.schema)), model).collect()
    held_out = [(r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored if r["doc_id"] is not None and r["doc_id"] % 3 == 1 and r["text"]]
    assert np.mean(held_out) > 0.95 and len(scored) == 242
    assert all(r["toxicity"] == 0.5 for r in score_toxicity(docs, {}).collect())


def test_language_of_held_out_rows(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(words(draw, 30, "abcde" if i % 2 else "fghij")), "ab" if i % 2 else "fg") for i in range(160)]
    docs = spark.createDataFrame([*rows, (200, None, "ab"), (201, "12 !", None)], "doc_id long, text string, lang string")
    got = detect_languages(docs, train_languages(docs.where("doc_id < 80"))).collect()
    assert all(r["language"] == r["lang"] for r in got if r["doc_id"] < 160)
    assert [(r["language"], r["language_share"]) for r in got if r["doc_id"] >= 200] == [("und", 0.0)] * 2


def test_languages_are_learned_from_distinct_and_from_long_texts(spark, monkeypatch):
    draw = random.Random(7)
    copied = [(" ".join(words(draw, 30, "abcde")), "ab") for _ in range(40)] * 200
    single = [(" ".join(words(draw, 30, "fghij")), "fg") for _ in range(40)]
    long = [(" ".join(words(draw, 600, "klmno")), "kl") for _ in range(40)]
    seen = []
    monkeypatch.setattr("skyvault.llm.languages.fit", lambda texts, languages: seen.extend(zip(texts, languages, strict=True)))
    docs = spark.createDataFrame(copied + single + long, "text string, lang string")
    train_languages(docs, sample_rows=60, most_chars=1000)
    n = {lang: sum(x == lang for _, x in seen) for lang in ("ab", "fg", "kl")}
    assert len(set(seen)) == len(seen) and all(10 <= x <= 30 for x in n.values()) and max(len(t) for t, _ in seen) == 1000
    seen.clear()
    train_languages(docs, sample_rows=0)
    assert sorted(lang for _, lang in seen) == ["ab", "fg", "kl"]


def test_versions_of_a_text_have_the_samples_of_each(spark):
    rows = [(1, "a b b c", "b c d"), (2, "a  a", None), (3, None, "A a"), (4, "", " \t"), (1, "a b", "e")]
    table = spark.createDataFrame(rows, "id int, old string, new string")
    got = {r["id"]: r for r in sample_versions(table, ["id"], ["old", "new"]).collect()}
    for name in ("old", "new"):
        alone = {r["id"]: r["samples"] for r in sample_words(table.select("id", F.col(name).alias("text")), ["id"]).collect()}
        assert {i: r[name] for i, r in got.items() if r[name]} == alone
    assert sorted(got) == [1, 2, 3] and got[2]["old"] == got[3]["new"] and got[2]["new"] is None


def test_fingerprints_estimate_weighted_jaccard(spark):
    draw = random.Random(8)
    a, b = words(draw, 300), words(draw, 300)
    rows = [("a", " ".join(a)), ("same", " ".join(a[::-1])), ("half", " ".join(a[:150] + b[:150])), ("b", " ".join(b)), ("none", None)]
    samples = sample_words(spark.createDataFrame(rows, "id string, text string"), ["id"], samples=128)
    got = {r["id"]: r["p"] for r in samples.select("id", fingerprint(F.col("samples")).alias("p")).collect()}
    assert got["a"] == got["same"] and "none" not in got

    def truth(x, y):
        x, y = x.split(), y.split()
        both = {*x, *y}
        return sum(min(x.count(w), y.count(w)) for w in both) / sum(max(x.count(w), y.count(w)) for w in both)

    text = dict(rows)
    for x, y in (("a", "half"), ("a", "b"), ("b", "half")):
        estimate = spark.range(1).select(likeness(F.lit(got[x]), F.lit(got[y]), 128)).first()[0]
        assert abs(estimate - truth(text[x], text[y])) < 0.15


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, html string, url string, lang string")
    rules = spark.createDataFrame([("com", "/", "allow")], "host string, path string, verdict string")
    assert near_duplicate_groups(docs).count() == 0
    assert extract_main_text(docs).count() == 0
    assert judge_urls(docs, rules).count() == 0
    assert train(docs, docs.select("doc_id", F.lit(1).alias("label"))) == {}
    assert detect_languages(docs, train_languages(docs)).count() == 0
    assert Pieces(model_bytes()).encode(pa.array([], pa.string())).to_pylist() == []
