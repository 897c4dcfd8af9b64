"""A learned text classifier as an alternative scorer.

Training uses posts whose intended label is one of the three labels; the
features come from the text alone: lower-cased word and word-pair counts,
hashed into a fixed number of buckets and weighted by inverse document
frequency, followed by a multinomial logistic regression.  Every stage is a
Spark ML stage, so fitting is a distributed job (tree-aggregated gradients,
no driver-side data) and prediction is a narrow map with no shuffle.

The fitted pipeline is saved to a folder so later data is labelled by the
same model; ``load_model`` reads it back.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LABELS
from ..session import run_dir

# Hashed feature space: large enough that collisions barely matter for short
# posts, small enough that the model's coefficient matrix stays a few MB.
FEATURE_BUCKETS = 1 << 18


def training_rows(posts: DataFrame, text_col: str = "text", label_col: str = "true_sentiment") -> DataFrame:
    """Rows usable for training: non-null text and a label among the three."""
    return posts.where(F.col(text_col).isNotNull() & F.col(label_col).isin(*LABELS)).select(
        F.col(text_col).alias("text"), F.col(label_col).alias("label_text")
    )


def text_pipeline(buckets: int = FEATURE_BUCKETS, reg: float = 0.01, iterations: int = 40) -> Pipeline:
    """Tokenise, add word pairs, hash, weight by IDF and fit a logistic regression."""
    words = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[^\p{L}\p{N}#@']+", toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    both = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=buckets)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2)
    index = StringIndexer(inputCol="label_text", outputCol="_label", stringOrderType="alphabetAsc")
    model = LogisticRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction",
        family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=iterations,
    )
    return Pipeline(stages=[words, pairs, both, tf, idf, index, model])


def fit(posts: DataFrame) -> PipelineModel:
    """Fits the classifier on ``training_rows(posts)``.

    Three stages go over all the rows.  They are written to the shared folder first,
    so that the query behind ``posts`` runs once.
    """
    spark = posts.sparkSession
    rows, path = training_rows(posts), run_dir(spark, "training-rows")
    rows.write.parquet(path)
    return text_pipeline().fit(spark.read.schema(rows.schema).parquet(path))


def save_model(model: PipelineModel, path: str) -> str:
    """Writes the fitted model to ``path``, which must not exist yet."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, posts: DataFrame, key: str = "id", text_col: str = "text") -> DataFrame:
    """``key`` and ``predicted`` (a label) for every post with non-null text."""
    index = next(s for s in model.stages if hasattr(s, "labelsArray"))
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted", labels=index.labelsArray[0])
    rows = posts.where(F.col(text_col).isNotNull()).select(F.col(key), F.col(text_col).alias("text"))
    return to_label.transform(model.transform(rows)).select(key, "predicted")
