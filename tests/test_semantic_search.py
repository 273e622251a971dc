"""Sentence vectors and the vector index, over a small bilingual vocabulary and corpus made up for the tests."""

import random

import numpy as np
import pytest

from skyvault.operators.feedback import search, vector_array
from skyvault.operators.sentence_vectors import fit_sentence_model, load_encoder, with_sentence_vectors
from skyvault.operators.vector_index import VectorIndex
from skyvault.session import new_run_dir

SENSES = [["bagage", "luggage"], ["perdu", "lost"], ["retard", "delay"], ["équipage", "crew"], ["aimable", "friendly"], ["repas", "meal"],
          ["froid", "cold"], ["vol", "flight"]]
SIZE = 64


@pytest.fixture(scope="module")
def word_vectors(spark):
    draw = np.random.default_rng(1)
    rows = []
    for sense in SENSES:
        middle = draw.standard_normal(SIZE)
        rows += [(word, (middle + 0.4 * draw.standard_normal(SIZE)).tolist()) for word in sense]
    rows += [("vol", rows[0][1]), ("null", None), (None, rows[0][1]), ("gap", [None] + rows[0][1][1:])]
    return spark.createDataFrame(rows, "term string, vector array<float>")


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    odd = [None, "", "...", "unknown words only", "NULL gap", "Vol! VOL,vol"]
    texts = odd + [f"{draw.choice(['le', 'the'])} vol flight {' '.join(draw.choice(s) for s in draw.sample(SENSES, 2))}" for _ in range(300)]
    texts += ["lost luggage flight"] * 150
    return spark.createDataFrame([(f"D{i:04d}", "x", t) for i, t in enumerate(texts)], "doc_id string, doc_type string, text string")


@pytest.fixture(scope="module")
def model(word_vectors, docs):
    return fit_sentence_model(word_vectors, docs, "text").cache()


def cosine(a, b):
    return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))


def test_translations_lie_close_together(model):
    encode = load_encoder(model)
    pairs = [("bagage perdu", "lost luggage"), ("équipage aimable", "friendly crew"), ("repas froid", "the meal was cold")]
    for i, (french, english) in enumerate(pairs):
        near = cosine(*encode([french, english]))
        far = [cosine(*encode([french, other])) for j, (_, other) in enumerate(pairs) if j != i]
        assert near > 0.6 and near > max(far) + 0.4


def test_model_follows_its_definition(word_vectors, docs, model):
    """Weights and the common direction, computed again in plain Python."""
    texts = [[w for w in "".join(c if c.isalnum() else " " for c in (r["text"] or "").lower()).split()] for r in docs.collect()]
    n = sum(map(len, texts))
    raw = {}
    for r in word_vectors.collect():
        if r["term"] and r["vector"] and None not in r["vector"]:
            raw[r["term"]] = min(raw.get(r["term"], r["vector"]), r["vector"])
    scaled = {t: np.array(v) * 1e-3 / (1e-3 + sum(ws.count(t) for ws in texts) / n) for t, v in raw.items()}
    common = sum(sum((scaled[w] for w in ws if w in scaled), np.zeros(SIZE)) / len(ws) for ws in texts if ws)
    common /= np.linalg.norm(common)
    got = {r["term"]: np.array(r["vector"]) for r in model.collect()}
    assert got.keys() == raw.keys()
    for t, v in got.items():
        assert np.allclose(v, scaled[t] - (scaled[t] @ common) * common, atol=1e-5)


def test_joined_vectors_equal_encoded_ones(docs, model):
    one = {r["doc_id"]: r["vector"] for r in with_sentence_vectors(docs, "doc_id", "text", model).collect()}
    two = {r["doc_id"]: r["vector"] for r in with_sentence_vectors(docs, "doc_id", "text", model, most_bytes=10).collect()}
    assert one.keys() == two.keys() and all(np.allclose(one[k], two[k], atol=1e-6) for k in one)
    assert not any(one["D0000"]) and not any(one["D0003"]) and any(one["D0005"])


def test_index_finds_what_an_exact_search_finds(spark, docs, model):
    store = with_sentence_vectors(docs, "doc_id", "text", model)
    encode = load_encoder(model)
    queries = ["bagage perdu", "friendly crew", "repas froid", "delay", "unknown"]
    index = VectorIndex(new_run_dir(spark, "index"), SIZE, bits=5)
    index.append(store.where("doc_id < 'D0100'"))
    index.append(store.where("doc_id >= 'D0100'"))
    exact = search(store, queries, 10, encode).collect()
    assert sorted(map(str, index.search(spark, queries, encode, 10, visits=None).collect())) == sorted(map(str, exact))
    found = index.search(spark, queries, encode, 10, visits=8).collect()
    best = {(r["query"], r["rank"]): r["score"] for r in exact}
    assert sum(abs(best[r["query"], r["rank"]] - r["score"]) < 1e-6 for r in found) >= 0.9 * len(exact)
    assert len({(r["query"], r["doc_id"]) for r in found}) == len(found)
    plan = index.read(spark).where("copy = 1 and signature in (3, 4)")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(copy" in plan


def test_index_of_texts_finds_the_same_and_stores_no_vectors(spark, docs, model):
    store, encode = with_sentence_vectors(docs, "doc_id", "text", model), load_encoder(model)
    by_vector, by_text = (VectorIndex(new_run_dir(spark, "index"), SIZE, bits=5, text_col=c) for c in (None, "text"))
    for index in (by_vector, by_text):
        index.append(store)
    for visits in (4, None):
        one, two = (i.search(spark, ["bagage perdu", "repas froid"], encode, 10, visits).orderBy("query", "rank").collect() for i in (by_vector, by_text))
        assert len(one) == 20 and one == two
    assert "vector" not in spark.read.parquet(by_text.path).columns


def test_vectors_of_an_empty_corpus(word_vectors, docs):
    model = fit_sentence_model(word_vectors, docs.limit(0), "text")
    assert model.count() == 16 and with_sentence_vectors(docs.limit(0), "doc_id", "text", model).count() == 0


def test_vectors_stay_in_the_memory_of_their_matrix():
    m = np.arange(6, dtype=np.float32).reshape(2, 3)
    column = vector_array(m)
    assert column.to_pylist() == m.tolist() and column.values.buffers()[1].address == m.ctypes.data
    assert vector_array(np.zeros((0, 3))).to_pylist() == []
