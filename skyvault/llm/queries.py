"""The operators of this subpackage over the tables of a folder: each function takes (spark, folder).

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvault.llm.centroids import cluster_vectors
from skyvault.llm.decontamination import benchmark_passages
from skyvault.llm.fill_in_middle import fill_in_middle
from skyvault.llm.html_text import extract_main_text
from skyvault.llm.languages import detect_languages
from skyvault.llm.languages import train as train_languages
from skyvault.llm.near_duplicates import near_duplicate_groups
from skyvault.llm.repeated_passages import remove_repeated_passages
from skyvault.llm.secret_scan import find_secrets, spans_text
from skyvault.llm.shared import new_folder, read_table
from skyvault.llm.source_mix import mix_sources
from skyvault.llm.subwords import encode_and_decode, model_bytes
from skyvault.llm.toxicity import score_toxicity, train
from skyvault.llm.url_filter import judge_urls


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, threshold=85)


def _remainder(divisor: int) -> Column:
    """crc32 of the document's id as text, modulo ``divisor``; 0 for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor)), F.lit(0))


def toxicity_model(docs: DataFrame, folder: str) -> dict[int, float]:
    """A model learned from the labelled documents of the two folds that aren't held out."""
    labels = read_table(docs.sparkSession, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return train(docs, labels.where(_remainder(3) != 1))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model that never saw the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, folder))
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of how many items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


# Which parts of the web to take: the longest rule that fits a URL decides.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def subword_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The subword ids of each document, and whether they decode to its text again."""
    tokens = encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), model_bytes())
    return tokens.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                         (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur again."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"), window_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and other secrets; scans into a ledger of its own."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), new_folder(spark, "secret-ledger"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = detect_languages(docs.drop("lang"), train_languages(docs.where(_remainder(4) != 2)))
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_share").alias("score"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids of each vector after three rounds."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def middles_at_the_end(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document in fill-in-the-middle form, and of the text restored from it."""
    found = fill_in_middle(read_table(spark, folder, "documents"), "doc_id", "text", with_output=False)
    return found.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, with sources weighed 5, 2, 1 in turn."""
    mix = mix_sources(read_table(spark, folder, "documents"), "doc_id", "text", "source")
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
