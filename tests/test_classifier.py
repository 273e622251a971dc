"""The review sentiment classifier beats the majority label on held-out reviews."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyvault.operators.classifier import held_out_split, labelled_reviews, train_and_predict
from skyvault.plans.warehouse import Warehouse


def test_held_out_accuracy(spark, data_dir):
    reviews = Warehouse(spark, os.path.join(data_dir, "sf0.01")).stg("reviews")
    train, test = held_out_split(labelled_reviews(reviews))
    pred = train_and_predict(train, test.dropDuplicates(["review_id"])).cache()
    acc = pred.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    majority = train.groupBy("label").count().agg(F.max("count")).first()[0] / train.count()
    assert pred.count() > 0
    assert acc >= 0.60 and acc >= majority + 0.10
