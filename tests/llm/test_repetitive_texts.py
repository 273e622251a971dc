"""Very repetitive texts take memory and time in proportion to their length. All texts are made up for the test."""

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from skyvault.llm import subwords
from skyvault.llm.decontamination import benchmark_passages, item_windows
from skyvault.llm.secret_scan import find_secrets, spans_text
from skyvault.llm.shared import new_folder
from skyvault.llm.textarrays import ALPHANUMERIC, find_words, texts


def test_one_word_repeated_in_text_and_item(spark):
    items = spark.createDataFrame([("a", "so " * 400), ("b", "so " * 30), ("c", "so " * 3 + "what")], "item_id string, text string")
    [windows] = item_windows(items, 10)
    windows.order_by_rarity({})
    assert len(windows.size) == 2    # ten times "so", and c
    [(_, _, buf, offsets)] = texts(pa.array(["so " * 60_000]))
    w = find_words(buf, offsets, ALPHANUMERIC, lower=True)
    tracemalloc.start()
    window, _ = windows.found_in(w)
    assert len(window) == 60_000 - 9 and windows.items_of(window) == {"a", "b"}
    assert tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()
    docs = spark.createDataFrame([(1, "so " * 60_000), (2, "so " * 9)], "doc_id long, text string")
    got = {r["doc_id"]: (r["items"], [tuple(s) for s in r["hit_spans"]]) for r in benchmark_passages(docs, items).collect()}
    assert got == {1: (["a", "b"], [(0, 60_000)]), 2: ([], [])}


def test_candidates_in_parts_find_the_same(spark, monkeypatch):
    draw = random.Random(5)
    text = " ".join(draw.choice("ab") for _ in range(3000))
    [windows] = item_windows(spark.createDataFrame([("x", text[:900]), ("y", text[-700:])], "item_id string, text string"), 10)
    windows.order_by_rarity({})
    [(_, _, buf, offsets)] = texts(pa.array([text]))
    w = find_words(buf, offsets, ALPHANUMERIC, lower=True)
    whole = sorted(zip(*(x.tolist() for x in windows.found_in(w)), strict=True))
    monkeypatch.setattr("skyvault.llm.decontamination.BLOCK_CANDIDATES", 700)
    assert whole and sorted(zip(*(x.tolist() for x in windows.found_in(w)), strict=True)) == whole


def test_thousands_of_secrets_in_one_text(spark):
    digest = "0123456789abcdef" * 2
    docs = spark.createDataFrame([(1, f"{digest} " * 16_000)], "doc_id long, text string")
    [row] = find_secrets(docs, new_folder(spark, "ledger")).select(spans_text(F.col("secrets")).alias("s")).collect()
    assert row["s"] == ",".join(f"hex:{33 * i}:{33 * i + 32}" for i in range(16_000))


def test_known_pairs_stay_bounded(monkeypatch):
    monkeypatch.setattr(subwords, "KNOWN_PAIRS", 50)
    pieces = subwords.Pieces.__new__(subwords.Pieces)
    pieces.score, pieces.stays, pieces.n_stays = {"ab": 0.0}, subwords.defaultdict(dict), 0
    for i in range(500):
        assert pieces.pair_stays("x", chr(1000 + i))
        assert not pieces.pair_stays("a", "b")
        assert sum(map(len, pieces.stays.values())) <= 50
