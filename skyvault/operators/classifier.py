"""Review sentiment classifier on Spark ML: word and word-pair tokens -> hashed TF-IDF -> logistic regression.

Training and scoring are distributed Spark ML stages; no review text is
collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentiment labels after upper-casing; the two negative spellings are one class.
LABELS = {"POSITIF": "POSITIF", "NEUTRE": "NEUTRE", "NÉGATIF": "NEGATIF", "NEGATIF": "NEGATIF"}


def sentiment_label(col):
    u = F.upper(F.trim(col))
    expr = None
    for k, v in LABELS.items():
        expr = F.when(u == k, v) if expr is None else expr.when(u == k, v)
    return expr


def labelled_reviews(stg_reviews: DataFrame) -> DataFrame:
    return (stg_reviews.select("review_id", F.col("review_text").alias("text"),
                               sentiment_label(F.col("nlp_sentiment")).alias("label"))
            .where(F.col("label").isNotNull() & F.col("text").isNotNull()).distinct())


def sentiment_pipeline(num_features: int = 1 << 16, reg: float = 0.05) -> Pipeline:
    """Unigrams and bigrams (reviews chain stock phrases, so word pairs carry the tone), hashed TF-IDF,
    multinomial logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="unigrams", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="unigrams", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(unigrams, bigrams) AS tokens FROM __THIS__"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial", regParam=reg,
                           maxIter=30),
    ])


def train_and_predict(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit on ``train`` (review_id, text, label) and predict labels for ``test``."""
    model = sentiment_pipeline().fit(train)
    indexer = model.stages[0]
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = back.transform(model.transform(test))
    return scored.select("review_id", "label", "predicted")


def held_out_split(labelled: DataFrame, holdout_suffix: str = "0"):
    """Reviews whose id ends in ``holdout_suffix`` are held out; the rest train."""
    hold = F.col("review_id").endswith(holdout_suffix)
    return labelled.where(~hold), labelled.where(hold)
