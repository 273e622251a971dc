"""Fingerprints whose agreement measures how much two texts share, by consistent weighted sampling.

A text is a bag of words; a word weighs as many characters as its occurrences cover. For each of the fingerprint's samples,
every word draws gamma-distributed values that depend on nothing but the word and the sample, and the smallest result wins
(Ioffe, 2010). Two texts agree on a sample with a probability equal to their generalised Jaccard similarity, the sum of
the smaller weights over the sum of the larger ones.

Only column functions are used: words and samples go through generated code, and a sample is a single long whose minimum
Spark combines like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
_HALF = float(2**32)


def _uniform(bits: Column, high: bool) -> Column:
    """A number above 0 and below 1 from half of a hash."""
    half = F.shiftrightunsigned(bits, 32) if high else bits.bitwiseAND(F.lit(2**32 - 1))
    return (half + F.lit(0.5)) / F.lit(_HALF)


def _sample(word: Column, log_weight: Column, i: int) -> Column:
    """A word's value in sample ``i`` and, in the low bits, which word and weight class it stands for."""
    a, b, c = (F.xxhash64(word, F.lit(3 * i + j)) for j in range(3))
    r = -F.log(_uniform(a, True) * _uniform(a, False))          # Gamma(2, 1)
    log_c = F.log(-F.log(_uniform(b, True) * _uniform(b, False)))
    beta = _uniform(c, True)
    t = F.floor(log_weight / r + beta)
    value = log_c - r * (t - beta) - r
    scaled = ((value + 64) * F.lit(float(2**34))).cast("long")  # values lie between -100 and 4, so 22 bits are left
    return F.shiftleft(scaled, 22).bitwiseOR(F.xxhash64(word, t).bitwiseAND(F.lit(2**22 - 1)))


def sample_versions(texts: DataFrame, keys: list[str], versions: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and, in place of each text column of ``versions``, its samples (array<long>); null for a text without words.

    A word's draws depend on its weight only at the end, so versions of a text that share words share most of the work. Rows
    with equal keys count as one text; keys whose texts all lack words are left out. If the rows are dealt out by one of the
    keys already, nothing is shuffled.
    """
    each = texts.select(*keys, F.posexplode(F.array(*versions)).alias("version", "text"))
    words = each.select(*keys, "version", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    weighed = words.select(*keys, "version", F.xxhash64("word").alias("word"), F.length("word").alias("n")).groupBy(*keys, "word").agg(
        *[F.log(F.sum(F.when(F.col("version") == v, F.col("n"))).cast("double")).alias(f"log_weight_{v}") for v in range(len(versions))])
    least = weighed.groupBy(*keys).agg(*[F.min(_sample(F.col("word"), F.col(f"log_weight_{v}"), i)).alias(f"s{v}_{i}")
                                         for i in range(samples) for v in range(len(versions))])
    return least.select(*keys, *[F.when(F.col(f"s{v}_0").isNotNull(), F.array(*[f"s{v}_{i}" for i in range(samples)])).alias(name)
                                 for v, name in enumerate(versions)])


def sample_words(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and samples (array<long>) of each group of ``texts`` (with text); texts without words are left out."""
    return sample_versions(texts, keys, ["text"], samples).withColumnRenamed("text", "samples")


def fingerprint(samples: Column) -> Column:
    """Samples as text: eight hexadecimal digits each; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(F.xxhash64(s).bitwiseAND(F.lit(2**32 - 1))), 8, "0")), ""),
                      F.lit(""))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of the samples on which two fingerprints agree; two empty ones are alike."""
    same = reduce(lambda n, i: n + (F.substring(a, 8 * i + 1, 8) == F.substring(b, 8 * i + 1, 8)).cast("int"), range(samples), F.lit(0))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / F.lit(float(samples)))
