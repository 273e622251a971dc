"""Targets and whole documents of a mix against plain Python over small tables."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from skyvault.llm import source_mix
from skyvault.llm.source_mix import fit_budget, mix_sources

SCHEMA = "doc_id long, text string, source string, size int, name string"


def shares(sizes, weights, percent, most):
    """Share the budget by weight; hold sources at their limit and share the rest again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    held, left = {}, sum(sizes.values()) * percent / 100
    while True:
        free = [s for s in order if s not in held]
        got = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if got[s] >= most * sizes[s]}
        if not above:
            return held | got
        held |= above
        left -= sum(above.values())


@pytest.mark.parametrize("percent, weights", [(150, (5, 2, 1)), (30, (1, 7)), (200, (1, 1)), (500, (3,))])
def test_sources_come_near_their_targets(spark, percent, weights):
    draw = random.Random(4)
    rows = [(i, " ".join(["w"] * draw.choice([1, 2, 3, 9, 40])), draw.choice(["a", "b", "é", "Z", "", None, "a", "a"])) for i in range(400)]
    rows += [(500 + i, "same text here", "hot") for i in range(300)] + [(900, None, "a"), (901, " \n", "empty"), (None, "x y", "b"), (None, "x y", "b")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = mix_sources(docs, "doc_id", "text", "source", weights, percent).collect()
    assert sorted(((r["doc_id"], r["source"], r["size"]) for r in got), key=str) == sorted(
        ((i, s, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, s in rows), key=str)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    want = shares(sizes, weights, percent, 2)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    for s, target in want.items():
        assert abs(taken[s] - target) <= (2 if s == "hot" else 1)      # the hot source has only texts of three words
    again = mix_sources(docs.repartition(7), "doc_id", "text", "source", weights, percent).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_an_empty_table_gives_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), "doc_id", "text", "source").count() == 0


def test_budgets_are_met_as_closely_as_all_choices_allow(monkeypatch):
    draw = random.Random(9)
    for exact_below in (source_mix.EXACT_BELOW, 20):
        monkeypatch.setattr(source_mix, "EXACT_BELOW", exact_below)
        for _ in range(200):
            size = np.array(draw.sample(range(1, 30), draw.randrange(1, 4)))
            count = np.array([draw.randrange(1, 6) for _ in size])
            budget = draw.randrange(int(size @ count) + 10)
            taken = fit_budget(size, count, budget)
            assert (taken >= 0).all() and (taken <= count).all() and size @ taken <= budget
            total = int(size @ count)
            first = np.array([n * budget // total for n in count]) if budget < total else count
            best = max(w for t in product(*[range(a, n + 1) for a, n in zip(first, count)]) if (w := int(size @ np.array(t))) <= budget)
            if exact_below > budget:
                assert size @ taken == best
