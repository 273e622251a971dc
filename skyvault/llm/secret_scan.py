"""Secrets in texts, by a ledger of scanned contents.

A text's address is the SHA-256 of its content, so a version that many documents or dumps repeat is one blob. The ledger
remembers for each blob which rules it was scanned with and what they found. A scan reads the ledger, looks only at
contents and rule versions that it hasn't seen together, appends its findings, and joins all findings back to every document
with that content. A rule's version follows from its pattern: changing the pattern scans again, with that rule alone.

Only column functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvault.llm.shared import spread_key


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(f'{self.pattern} {self.group} {self.least}'.encode()).hexdigest()[:12]}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
)
_SPANS = "array<struct<version: string, start: bigint, end: bigint>>"
_PART = 64


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, rule: Rule) -> Column:
    """Code-point spans of a rule's matches, leftmost first and without overlap.

    The text between matches and the matches alternate; adding up their lengths gives the positions. An aggregate copies its
    state at every step, so the matches are added up in parts, from where each part begins: the time grows with their number,
    not with its square.
    """
    between, found = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    pieces = F.zip_with(F.slice(between, 1, F.size(found)), F.arrays_zip(found.alias("found"), measured.alias("measured")),
                        lambda b, m: F.struct(F.length(b).alias("gap"), F.length(m["found"]).alias("size"),
                                              F.length(m["measured"]).alias("measured")))
    zero = F.lit(0).cast("long")

    def step(acc: Column, p: Column) -> Column:
        begin, end = acc["at"] + p["gap"], acc["at"] + p["gap"] + p["size"]
        span = F.struct(F.lit(rule.version).alias("version"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(p["measured"] >= rule.least, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    def from_parts(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.aggregate(part, zero, lambda n, p: n + p["gap"] + p["size"]))
        begins = F.aggregate(lengths, F.array(zero), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))
        return F.flatten(F.zip_with(parts, F.slice(begins, 1, F.size(parts)), lambda part, at: F.aggregate(
            part, F.struct(at.alias("at"), F.array().cast(_SPANS).alias("spans")), step)["spans"]))

    def in_parts(p: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(p), F.lit(_PART)), lambda i: F.slice(p, i, _PART))

    return F.when(text.rlike(rule.pattern), _with(_with(pieces, in_parts), from_parts)).otherwise(F.array().cast(_SPANS))


def _address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _read_ledger(docs: DataFrame, ledger: str) -> DataFrame | None:
    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
        return None
    return spark.read.schema(f"blob binary, versions array<string>, spans {_SPANS}").parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (with text) and secrets: spans (start, kind_order, end, kind) in code points, end exclusive, in that order.

    ``ledger`` is a folder for the scanned contents; it is made by the first scan and only ever appended to, so a stopped
    scan can simply be run again. A null text counts as empty and has no secrets. A column named secrets is replaced; all
    other columns and repeated rows stay as they are.
    """
    versions = F.array(*[F.lit(r.version) for r in rules])
    text = F.col("text").cast("string")
    blobs = docs.where("text is not null").select(_address(text).alias("blob"), text.alias("text"))
    known = _read_ledger(docs, ledger)
    if known is None:
        todo = blobs.dropDuplicates(["blob"]).withColumn("todo", versions)
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_set("versions")).alias("seen"))
        todo = (blobs.dropDuplicates(["blob"]).join(seen, "blob", "left")
                .withColumn("todo", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))))
                .where(F.size("todo") > 0))
    found = F.concat(*[F.when(F.array_contains("todo", r.version), _spans(F.col("text"), r)).otherwise(F.array().cast(_SPANS))
                       for r in rules])
    todo.select("blob", F.col("todo").alias("versions"), found.alias("spans")).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.lit(i))])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    current = F.filter("spans", lambda s: F.array_contains(versions, s["version"]))
    # Spans of a content that was scanned twice are told apart as text, which Spark does by hash; structs it compares in pairs.
    coded = F.transform(current, lambda s: F.concat_ws(":", s["start"], order[s["version"]], s["end"]))

    def named(code: Column) -> Column:
        start, kind_order, end = (F.split_part(code, F.lit(":"), F.lit(i)).cast(t) for i, t in ((1, "long"), (2, "int"), (3, "long")))
        return F.struct(start.alias("start"), kind_order.alias("kind_order"), end.alias("end"), F.get(kinds, kind_order).alias("kind"))

    findings = (_read_ledger(docs, ledger).where(F.size("spans") > 0).select("blob", coded.alias("secrets"))
                .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("secrets"))).alias("secrets"))
                .select("blob", F.array_sort(F.transform("secrets", named)).alias("secrets"), spread_key("blob").alias("k")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "secrets"]).alias("row"),
                       _address(text).alias("blob"))
    none = F.array().cast("array<struct<start: bigint, kind_order: int, end: bigint, kind: string>>")
    return (rows.withColumn("k", spread_key("blob")).join(findings, ["k", "blob"], "left")
            .select("row.*", F.coalesce("secrets", none).alias("secrets")))


def spans_text(secrets: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, or each run of overlapping ones, replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(acc: Column, s: Column) -> Column:
        gap = text.substr((acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["text"], gap, F.lit(mark))).otherwise(acc["text"]).alias("text"))

    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(
        secrets, start, step, lambda acc: F.concat(acc["text"], text.substr((acc["at"] + 1).cast("int"), F.length(text)))))
