"""URL rules: a blocked Bloom filter passes possible hits to an exact join that removes the false ones.

A rule names a host and the beginning of a path. It fits a URL whose host is the rule's or a subdomain of it and whose
path starts with the rule's; of several, the longest decides. Every rule that can fit a URL is therefore one of the
URL's own candidates: a suffix of its host with a beginning of its path.

The filter has a row for each block of 64 bits: a key sets three bits of one block. It is small by construction (at
most ``MOST_BLOCKS`` rows, whatever the number of rules), so every task can hold it; with more rules than that suits,
it merely lets more candidates through to the exact join. Only column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvault.llm.shared import spread_key

MOST_BLOCKS = 1 << 18
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """Three of the 64 bits of a block."""
    h = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    bit = [F.call_function("shiftleft", one, F.pmod(F.shiftright(h, 6 * i), F.lit(64)).cast("int")) for i in range(3)]
    return bit[0].bitwiseOR(bit[1]).bitwiseOR(bit[2])


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the column ``key``: one row (block, bits) for each block in use."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))


def judge_urls(urls: DataFrame, rules: DataFrame, blocks: int = 1 << 16) -> DataFrame:
    """``urls`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict (text); of rules with the same host and path the smallest verdict holds. rule
    is host and path of the longest rule that fits, and verdict its verdict; a URL that no rule fits has a null rule
    and is allowed. A null URL or one without ``://`` has an empty host and path. Columns of ``urls`` with the names of
    added ones are replaced; all others and repeated rows stay as they are.
    """
    blocks = min(blocks, MOST_BLOCKS)
    listed = rules.where("host is not null").groupBy("host", F.coalesce("path", F.lit("")).alias("path")).agg(
        F.min("verdict").alias("verdict")).select(F.concat("host", F.lit("\n"), "path").alias("key"), "verdict",
                                                  F.concat("host", "path").alias("rule"), F.length("path").alias("n"))
    lengths = listed.agg(F.sort_array(F.collect_set("n")).alias("lengths"))    # as many as paths have lengths, not rules
    added = {"host", "path", "rule", "verdict"}
    others = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in added]
    urls = urls.select(F.struct(*others).alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    parts = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + F.lit(1)), "."))
    beginnings = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.col("path").substr(F.lit(1), n))
    candidates = (urls.select("host", "path").distinct().join(F.broadcast(lengths))
                  .withColumn("suffix", F.explode(suffixes)).withColumn("beginning", F.explode(beginnings))
                  .select("host", "path", F.concat("suffix", F.lit("\n"), "beginning").alias("key")))
    possible = (candidates.withColumn("block", _block(F.col("key"), blocks))
                .join(F.broadcast(bloom_filter(listed, blocks)), "block")
                .where(_bits(F.col("key")).bitwiseAND(F.col("bits")) == _bits(F.col("key"))))
    best = (possible.join(listed, "key").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
            .select("best", F.struct("host", "path").alias("url_key"), spread_key("host", "path").alias("k")))
    # The computed key lets Spark split the rows of a URL that a large part of the table repeats.
    judged = urls.select("*", F.struct("host", "path").alias("url_key"), spread_key("host", "path").alias("k")).join(
        best, ["k", "url_key"], "left")
    return judged.select("row.*", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
