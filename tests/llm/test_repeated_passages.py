"""Removed passages against a count of every window."""

import random
from collections import Counter

from skyvault.llm.repeated_passages import remove_repeated_passages


def expected(texts, window):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def test_matches_brute_force(spark):
    draw = random.Random(5)

    def text(n, letters="abcdefgh"):
        return " ".join(draw.choice(letters) + draw.choice("xyzé") for _ in range(n))

    shared, other = text(40), text(36)
    texts = [None, "", " \t\n", "one", text(34), shared, text(12) + "\n" + shared + " " + text(50), text(30) + " " + shared[:80], other + " " + other,
             shared.upper(), text(400), "la " * 90, "la " * 33, text(35)]
    texts += [texts[6].replace("ax", "bx", 1), texts[10] + " end", texts[13].replace(" ", " ", 1)]
    rows = [(i if i != 4 else None, t, "x") for i, t in enumerate(texts)] + [(10, texts[10], "again")]
    for window in (35, 10, 5):
        got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, key string"), window).collect()
        want = expected([r[1] for r in rows], window)
        assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == sorted((-1 if r[0] is None else r[0], *w) for r, w in zip(rows, want, strict=True))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
