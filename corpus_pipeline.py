"""From raw documents to subword ids: five stages, each over all that the one before it kept.

``STAGES`` lists (name, function). A function takes (spark, docs, folder), where ``folder`` holds the tables ``labels`` and
``benchmark``, and returns the documents that go on, with the columns of ``docs``; the last one adds token_ids. ``run`` writes
each stage's result to the shared work folder and starts the next from the files. Ids and texts may be null or repeated, and other
columns of the documents keep their values whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvault.llm.decontamination import benchmark_passages
from skyvault.llm.near_duplicates import near_duplicate_groups
from skyvault.llm.secret_scan import find_secrets, redacted
from skyvault.llm.shared import keep, new_folder, read_table
from skyvault.llm.subwords import encode_texts, model_bytes
from skyvault.llm.toxicity import score_toxicity, train


PASSAGE_WORDS = 10    # a shorter benchmark item is no evidence: its words occur anywhere


def packed(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs``, and all its other columns in one, so that no working column of an operator replaces them."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("other_columns"))


def unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of a packed table with their ``columns`` again."""
    return found.select([F.col(c) if c in ("doc_id", "text") else F.col("other_columns")[c].alias(c) for c in columns])


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity score above a half, by a model of the labelled ones.

    In training a toxic document weighs as much as four others, so a half already stands for a suspicion. Without labels that fit a
    document there is no evidence against any: every score is a half, and all documents stay. So do those without a text.
    """
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    rows = packed(docs)
    return unpacked(score_toxicity(rows, train(rows, labels)).where("toxicity <= 0.5"), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are at least 80 % alike.

    Rows with the same id and text are one document; texts without words are alike only if equal in id too.
    """
    rows = packed(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))    # tells rows apart where ids are missing or repeated
    groups = near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=5, threshold=80)
    kept = groups.where("kept").select(F.col("doc_id").alias("row_key"))
    return unpacked(rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]), docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage of ten words or more with a benchmark item."""
    found = benchmark_passages(packed(docs), read_table(spark, folder, "benchmark"), PASSAGE_WORDS)
    leaked = F.exists("hit_spans", lambda s: s["end"] - s["start"] >= PASSAGE_WORDS)
    return unpacked(found.where(~leaked), docs.columns)


def with_secrets_masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, access keys and other secrets in the texts; every document stays, and its n_chars follows the new text."""
    found = find_secrets(packed(docs), new_folder(spark, "secret-ledger")).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("other_columns.n_chars"))
        found = found.withColumn("other_columns", F.col("other_columns").withField("n_chars", n_chars))
    return unpacked(found, docs.columns)


def with_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's subword ids as token_ids, in place of a column of that name."""
    return encode_texts(docs, model_bytes())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("secrets", with_secrets_masked),
    ("subwords", with_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
