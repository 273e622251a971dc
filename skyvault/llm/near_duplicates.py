"""Near-duplicate texts: MinHash bands find candidates, odd sketches sort them out, full sets decide.

A text is the set of its word shingles. Two texts are linked if the Jaccard similarity of their sets reaches a
threshold, and a group is everything that links connect.

1. One pass over the texts computes each set's MinHash samples. Texts with equal sets form a class, and only the
   class goes on, so copies by the thousand cost as much as one text.
2. Classes that agree on all samples of a band are candidates. Each is tied to the smallest class of its band, not
   to all of them, and connected components of these ties bound where links can be. With the default 36 bands of 5
   samples, a pair at 0.85 is missed about once in a billion pairs, and one at 0.8 about once in a million.
3. Candidates get their full sets again. The parity bitmap ("odd sketch") of the samples tells from the XOR's
   population count which pairs can't be similar enough; intersections of full sets decide about the others.
   A component of many classes is dealt out in blocks of bounded size, each pair of blocks to a task of its own;
   a task returns one row for each class, not one for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.llm.shared import components, keep, map_batches, spread_key
from skyvault.llm.textarrays import NOT_SPACE, find_words, mix, rolling, texts

SKETCH_BITS = 512
BLOCK_CLASSES = 2000
_SALTS = np.random.default_rng(77).integers(1, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words count as one shingle."""
    if not len(words):
        return words
    return np.unique(rolling(words, min(size, len(words))))


def minhash(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The smallest value of each of ``samples`` hash functions over a set."""
    least = np.full(samples, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[None, i:i + 2048] * _SALTS[:samples, None]).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The samples folded into a bitmap: each flips one bit, so equal samples of two sketches cancel out."""
    bit = mix(samples ^ _SALTS[:len(samples)]) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bit.astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(bool)).view(np.uint64)


def sketch_similarity(popcount: np.ndarray, samples: int) -> np.ndarray:
    """Estimated Jaccard similarity from the population count of two sketches' XOR."""
    odd = np.minimum(popcount / SKETCH_BITS, 0.499)
    return 1 + SKETCH_BITS * np.log1p(-2 * odd) / (4 * samples)


def _describe(size: int, bands: int, rows: int):
    def run(batch: pa.RecordBatch):
        samples = bands * rows
        numbers, keys, band_keys = [], [], []
        for _, _, buf, offsets in texts(batch["text"]):
            words = find_words(buf, offsets, NOT_SPACE, lower=True)
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                s = shingle_set(words.hash[a:b], size)
                numbers.append(len(s))
                if not len(s):
                    keys.append(None)
                    band_keys.append(None)
                    continue
                keys.append(int(mix(np.array([mix(s).sum() + np.uint64(len(s))]))[0].view(np.int64)))
                grid = mix(minhash(s, samples).reshape(bands, rows) * _SALTS[:rows]).sum(axis=1, dtype=np.uint64)
                band_keys.append(mix(grid ^ _SALTS[:bands]).view(np.int64))
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(numbers, pa.int64()),
                               "class": pa.array(keys, pa.int64()), "bands": pa.array(band_keys, pa.list_(pa.int64()))})
    return run


def _full_sets(size: int):
    def run(batch: pa.RecordBatch):
        wanted, keys, cluster, sets = batch["class"].to_numpy(zero_copy_only=False), [], [], []
        clusters = batch["cluster"].to_numpy(zero_copy_only=False)
        for at, _, buf, offsets in texts(batch["text"]):
            words = find_words(buf, offsets, NOT_SPACE, lower=True)
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                s = shingle_set(words.hash[a:b], size)
                key = mix(np.array([mix(s).sum() + np.uint64(len(s))]))[0].view(np.int64) if len(s) else None
                if key == wanted[at + i]:    # an id may be repeated with another text
                    keys.append(int(key))
                    cluster.append(int(clusters[at + i]))
                    sets.append(s.view(np.int64))
        yield pa.record_batch({"class": pa.array(keys, pa.int64()), "cluster": pa.array(cluster, pa.int64()),
                               "shingles": pa.array(sets, pa.list_(pa.int64()))})
    return run


def link_block(keys: np.ndarray, lengths: np.ndarray, flat: np.ndarray, threshold: int, samples: int) -> np.ndarray:
    """For each set, the key of the first set of its group within the block.

    ``flat`` holds the sets one after the other. Groups grow from set to set: each is compared once with all that
    no group has yet. ``threshold`` is in hundredths.
    """
    starts = np.cumsum(lengths) - lengths
    ids = np.unique(flat, return_inverse=True)[1]
    sketches = np.stack([odd_sketch(minhash(flat[a:a + n], samples)) for a, n in zip(starts, lengths, strict=True)])
    slack = 6 * np.sqrt(threshold / 100 * (1 - threshold / 100) / samples) + 0.02
    root, free = np.full(len(keys), -1), np.ones(len(keys), dtype=bool)
    present = np.zeros(int(ids.max()) + 1, dtype=bool)
    for first in np.argsort(keys, kind="stable"):
        if not free[first]:
            continue
        free[first], queue = False, [first]
        while queue:
            i = queue.pop()
            root[i] = first
            rest = np.flatnonzero(free)
            if not len(rest):
                continue
            popcount = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            near = rest[(sketch_similarity(popcount, samples) >= threshold / 100 - slack)
                        & (100 * np.minimum(lengths[rest], lengths[i]) >= threshold * np.maximum(lengths[rest], lengths[i]))]
            if not len(near):
                continue
            own = ids[starts[i]:starts[i] + lengths[i]]
            present[own] = True
            take = np.repeat(starts[near] - (np.cumsum(lengths[near]) - lengths[near]), lengths[near])
            common = np.add.reduceat(present[ids[take + np.arange(len(take))]].astype(np.int64),
                                     np.cumsum(lengths[near]) - lengths[near])
            present[own] = False
            linked = near[100 * common >= threshold * (lengths[near] + lengths[i] - common)]
            free[linked] = False
            queue.extend(linked.tolist())
    return keys[root]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, threshold: int = 80, bands: int = 36,
                          rows: int = 5) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept; one row for each input row.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Words are what ASCII white space
    separates, with A-Z in lower case; ``threshold`` is the least similarity in hundredths. component_id is the
    smallest doc_id of the group and kept tells whether it is the row's own. A null or blank text has no shingles
    and is a group of its own. Repeated rows fall into one group; of rows without doc_id, component_id is null
    unless the group has an id, and kept is false.
    """
    samples = bands * rows
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = keep(map_batches(docs, _describe(shingle_words, bands, rows),
                                 "doc_id long, n_shingles long, class long, bands array<long>"), "minhash")
    classes = described.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("least_id"), F.any_value("bands").alias("bands"))
    in_bands = classes.select("class", F.explode("bands").alias("band"))
    # Ties to the band's smallest class; a band of one class makes none.
    least = in_bands.groupBy("band").agg(F.min("class").alias("v"), F.count("*").alias("n")).where("n > 1")
    ties = (in_bands.withColumn("k", spread_key("band"))
            .join(least.select(F.col("band").alias("least_band"), "v", spread_key("band").alias("k")), "k")
            .where("band = least_band and class <> v").select(F.col("class").alias("u"), "v"))
    clusters = keep(components(ties).select(F.col("node").alias("class"), F.col("root").alias("cluster")), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_CLASSES).alias("blocks"))

    wanted = clusters.join(described.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("wanted_id")),
                           "class")
    sets = map_batches(docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"])).select("text", "class", "cluster"),
                       _full_sets(shingle_words), "class long, cluster long, shingles array<long>")
    # A block's sets meet those of every block of the same cluster, its own included.
    block = F.pmod(F.xxhash64("class"), "blocks")
    dealt = (sets.withColumn("k", spread_key("cluster"))
             .join(sizes.select(F.col("cluster").alias("c"), "blocks", spread_key("cluster").alias("k")), "k")
             .where("cluster = c").withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("class", "shingles", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def link(table: pa.Table) -> pa.Table:
        column = table["shingles"].combine_chunks()
        keys = table["class"].to_numpy()
        lengths = np.diff(column.offsets.to_numpy()).astype(np.int64)
        flat = column.flatten().to_numpy().view(np.uint64)
        return pa.table({"u": keys, "v": link_block(keys, lengths, flat, threshold, samples)})

    links = dealt.groupBy("cluster", "i", "j").applyInArrow(link, "u long, v long")
    groups = components(links).withColumnRenamed("node", "class")
    by_class = described.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least_id"))
    rooted = keep(by_class.join(groups, "class", "left")
                  .select("class", "least_id", F.coalesce("root", "class").alias("root")), "groups")
    least_ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = (rooted.withColumn("k", spread_key("root"))
             .join(least_ids.select(F.col("root").alias("r"), "component_id", spread_key("root").alias("k")), "k")
             .where("root = r").select(F.col("class").alias("c"), "component_id", spread_key("class").alias("k")))
    named = described.select("doc_id", "n_shingles", "class", F.coalesce(spread_key("class"), F.lit(0)).alias("k"))
    return (named.where("class is not null").join(found, "k").where("class = c").select("doc_id", "n_shingles", "component_id")
            .unionByName(named.where("class is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
