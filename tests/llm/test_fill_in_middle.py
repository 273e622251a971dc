"""Fill-in-the-middle texts against a version that slices whole strings, and an exact round trip."""

import hashlib
import random
import re

import pytest

from skyvault.llm.fill_in_middle import fill_in_middle


def plain(id_, text):
    """(n, form, prefix_chars, middle_chars, output) by Python's own regular expressions and slices."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    sha = hashlib.sha256(f"1:{'' if id_ is None else id_}".encode()).hexdigest()
    h = [int(sha[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted(x % (n + 1) for x in h[:2])
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("piece_tokens", [1, 3, 16_384])
def test_outputs_match_slices_and_restore_the_text(spark, piece_tokens):
    draw = random.Random(2)
    odd = [None, "", " ", "a", "é", "<P>", "x<S>y", "<M", "<P<S", "S>P>", "ab" * 300, "😀b😀\n\r\t\x00c", "a.b"]
    texts = odd * 3 + ["".join(draw.choice(["ab", "c", " ", "é", "<", "P", ">", "😀", "\n", "9"]) for _ in range(draw.randrange(60)))
                       for _ in range(120)]
    rows = list(enumerate(texts)) + [(7, texts[7])] * 2 + [(7, "other")] + [(None, t) for t in odd] + [(None, "a.b")]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], "doc_id long, text string, form string, place int, id string")
    got = fill_in_middle(docs, "doc_id", "text", piece_tokens=piece_tokens).collect()
    assert all(hashlib.sha256(r["output"].encode()).hexdigest() == r["output_sha256"] for r in got)
    found = [(r["doc_id"], r["n_tokens"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored_sha256"]) for r in got]
    want = [(i, *plain(i, t), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_long_texts_and_empty_tables(spark):
    text = "word, " * 200_000 + "z" * 500_000
    docs = spark.createDataFrame([(i, text) for i in range(4)], "doc_id long, text string")
    for r in fill_in_middle(docs, "doc_id", "text", with_output=False).collect():
        want = plain(r["doc_id"], text)
        assert (r["n_tokens"], r["form"], r["prefix_chars"], r["middle_chars"]) == want[:4] and r["output"] is None
        assert r["output_sha256"] == hashlib.sha256(want[4].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert fill_in_middle(docs.limit(0), "doc_id", "text").count() == 0
