"""A training mix of several sources: each gives about as many words as its weight asks for, in whole documents.

Documents are counted by source and exact length. Only these counts decide how many documents of each length the mix takes:
an even share of every length first, then a bounded knapsack over what is left of the source's budget. Which documents of a
length are taken follows from a seeded draw. The groups of equal length are split by that draw, so a source or a length that
holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvault.llm.shared import keep
from skyvault.session import ship_package

EXACT_BELOW = 1 << 16    # words of a budget that the knapsack distributes; its time and memory grow with them
_WORD = r"[^\x20\x09-\x0D]+"
_SOURCE = ["name", "unnamed"]    # a source's name, and whether it is null


def fit_budget(size: np.ndarray, count: np.ndarray, budget: int) -> np.ndarray:
    """How many of the ``count`` documents of each length ``size`` to take, so that their words come close to ``budget``.

    The words never exceed the budget. Every length gives the same share of its documents at first. The rest of the budget, if
    above EXACT_BELOW, goes to long documents; what then remains is met as closely as the documents left allow.
    """
    total = sum(int(s) * int(n) for s, n in zip(size, count))
    if budget >= total:
        return count.copy()
    taken = np.array([int(n) * budget // total for n in count], dtype=np.int64)
    left = budget - sum(int(s) * int(n) for s, n in zip(size, taken))
    for i in np.argsort(-size):
        if left <= EXACT_BELOW:
            break
        more = min(int(count[i] - taken[i]), left // int(size[i]), -((EXACT_BELOW - left) // int(size[i])))
        taken[i] += more
        left -= more * int(size[i])
    if left > EXACT_BELOW:      # every document left is longer than what is left of the budget
        return taken
    items = []                  # a length's documents in lots of 1, 2, 4, ..., which add up to any number of them
    for i in np.flatnonzero((size <= left) & (count > taken)):
        free, lot = min(int(count[i] - taken[i]), left // int(size[i])), 1
        while free:
            lot = min(lot, free)
            items.append((i, lot))
            free, lot = free - lot, lot * 2
    reached, by = np.zeros(left + 1, dtype=bool), np.full(left + 1, -1)
    reached[0] = True
    for k, (i, lot) in enumerate(items):
        words = int(size[i]) * lot
        new = np.flatnonzero(reached[:-words] & ~reached[words:]) + words
        reached[new], by[new] = True, k
        if reached[left]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, lot = items[by[at]]
        taken[i] += lot
        at -= int(size[i]) * lot
    return taken


def source_targets(sources: DataFrame, weights: Sequence[int], percent: int, most_copies: int) -> DataFrame:
    """Each source's share of the mix. ``sources`` (name, unnamed, source_size) has one row for each source.

    By weight, but at most ``most_copies`` times the source's size; what that leaves over goes to the others by weight. In order of
    size against weight the sources that are held at their limit come first, so two running sums find them all.
    """
    in_order = Window.orderBy("unnamed", "name")
    number = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), number + 1)).withColumn(
        "most", F.col("source_size") * most_copies)
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "unnamed", "name")
    budget = F.sum("source_size").over(everything) * percent / 100
    before = F.sum("most").over(by_limit) - F.col("most")
    others = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    held = weighed.withColumn("budget", budget).withColumn("held", F.col("most") * others <= F.col("weight") * (F.col("budget") - before))
    left = F.col("budget") - F.sum(F.when(F.col("held"), F.col("most")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("held"), 0).otherwise(F.col("weight"))).over(everything)
    return held.select(*_SOURCE, "source_size", F.when(F.col("held"), F.col("most").cast("double"))
                       .otherwise(F.try_divide(F.col("weight") * left, open_weight)).alias("target"))


def mix_sources(docs: DataFrame, id_column: str, text_column: str, source_column: str, weights: Sequence[int] = (5, 2, 1),
                percent: int = 150, most_copies: int = 2, seed: int = 1) -> DataFrame:
    """How often a mix takes each document, so that every source comes near its target number of words.

    The mix has ``percent`` % as many words (runs of anything but ASCII white space) as ``docs``. Sources, in code point order
    and null last, have ``weights`` in turn. No document is taken more than ``most_copies`` times.

    One row for each document: the id, source, size (words), source_size, target (of its source) and copies. Texts that are null or
    without words have size 0 and are never taken. Rows with the same id are documents of their own. Reruns agree. Other
    columns of ``docs`` don't matter.
    """
    ship_package(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    sized = keep(docs.select(F.col(id_column).alias("id"), F.coalesce(source_column, F.lit("")).alias("name"),
                             F.col(source_column).isNull().alias("unnamed"), draw.alias("draw"), F.shiftrightunsigned(draw, 52).alias("part"),
                             F.coalesce(F.regexp_count(text_column, F.lit(_WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    parts = keep(sized.groupBy(*_SOURCE, "size", "part").agg(F.count("*").alias("n")), "lengths")
    targets = source_targets(parts.groupBy(*_SOURCE).agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, percent, most_copies)

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")      # so that reruns break ties alike
        size, count = lengths["size"].to_numpy(), lengths["n"].to_numpy()
        each, rest = divmod(int(lengths["target"].iloc[0] + 0.5), int(lengths["source_size"].iloc[0]))
        return lengths.assign(each=each, more=fit_budget(size, count, rest))[[*_SOURCE, "size", "each", "more"]]

    lengths = parts.where("size > 0").groupBy(*_SOURCE, "size").agg(F.sum("n").alias("n")).join(targets, _SOURCE)
    plan = lengths.groupBy(*_SOURCE).applyInPandas(fit, "name string, unnamed boolean, size long, each long, more long")
    # The first ``more`` documents of a length in order of their draws get one more copy: all of some parts, some of one part.
    before = F.sum("n").over(Window.partitionBy(*_SOURCE, "size").orderBy("part")) - F.col("n")
    quotas = parts.join(plan, [*_SOURCE, "size"], "left").select(
        *_SOURCE, "size", "part", F.coalesce("each", F.lit(0)).alias("each"), (F.coalesce("more", F.lit(0)) - before).alias("quota"))
    place = F.row_number().over(Window.partitionBy(*_SOURCE, "size", "part").orderBy("draw", "id"))
    return (sized.withColumn("place", place).join(quotas, [*_SOURCE, "size", "part"]).join(targets, _SOURCE)
            .select(F.col("id").alias(id_column), F.when(~F.col("unnamed"), F.col("name")).alias("source"), "size", "source_size", "target",
                    (F.col("each") + (F.col("place") <= F.col("quota")).cast("long")).alias("copies")))
