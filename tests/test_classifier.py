"""The learned classifier: quality on held-out posts, and the saved model reused."""

import pytest
from pyspark.sql import functions as F

from moodlens.operators import classifier
from moodlens.plans import inputs, message_jobs

from helpers import rows


@pytest.fixture(scope="module")
def trained(spark, small):
    posts = inputs.stored_posts(spark, small)
    train, held_out = posts.randomSplit([0.8, 0.2], seed=7)
    return classifier.fit(train), held_out


def test_held_out_accuracy(trained):
    model, held_out = trained
    truth = held_out.where(F.col("true_sentiment").isin("positive", "negative", "neutral"))
    pred = classifier.predict(model, truth).join(truth.select("id", "true_sentiment"), "id")
    acc = pred.select(F.avg((F.col("predicted") == F.col("true_sentiment")).cast("double"))).first()[0]
    assert acc >= 0.7


def test_saved_model_gives_the_same_labels(spark, trained, scratch):
    model, held_out = trained
    path = classifier.save_model(model, f"{scratch}/model")
    again = classifier.load_model(path)
    assert rows(classifier.predict(model, held_out)) == rows(classifier.predict(again, held_out))


def test_training_posts_are_read_once(spark):
    # Invented posts, counted as they are read.
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    posts = spark.createDataFrame([(f"{w} {i % 3}", w) for i in range(20) for w in ("positive", "negative")], "text string, true_sentiment string")
    classifier.fit(posts.mapInArrow(count, posts.schema))
    assert read.value == 40


def test_learned_labels_job(spark, tiny):
    out = message_jobs.learned_labels(spark, tiny)
    store = message_jobs.stream_store(spark, tiny)
    assert out.columns == ["id", "predicted"]
    assert out.count() == store.where(F.col("text").isNotNull()).count()
    assert out.select("id").distinct().count() == out.count()
    assert out.where(~F.col("predicted").isin("positive", "negative", "neutral")).count() == 0
    compared = out.join(store.select("id", "true_sentiment"), "id").where(
        F.col("true_sentiment").isin("positive", "negative", "neutral")
    )
    acc = compared.select(F.avg((F.col("predicted") == F.col("true_sentiment")).cast("double"))).first()[0]
    assert acc >= 0.7
