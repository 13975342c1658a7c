"""Learned models on the catalog, the crawls and the matrix, with Spark ML.

Training and scoring are distributed Spark ML stages (feature hashing, logistic regression, gradient-boosted
trees, ALS, k-means); only model parameters live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IndexToString, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_tag(genres, sep: str = "|"):
    """The first non-empty tag of a multi-valued field, or null."""
    return F.get(F.array_remove(F.split(F.col(genres), "\\Q" + sep + "\\E"), ""), 0)


def title_tokens(text: str) -> "F.Column":
    """Lower-cased words of a title (a trailing ``(YYYY)`` removed) plus their character trigrams.

    Trigrams carry the signal of invented or rare words, whose syllables repeat across titles.
    """
    words = F.filter(F.split(F.lower(F.regexp_replace(F.col(text), r"\(\d{4}\)\s*$", "")), r"[^\p{L}]+"),
                     lambda w: w != "")

    def trigrams(w):
        padded = F.concat(F.lit("^"), w, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1)))
        return F.transform(starts, lambda k: F.substring(padded, k, 3))
    return F.concat(words, F.flatten(F.transform(words, trigrams)))


def train_title_classifier(train: DataFrame, text: str = "title", label: str = "label",
                           num_features: int = 1 << 14):
    """Multinomial logistic regression over hashed title words and trigrams.

    Returns ``(labels, featurizer, model)``; scoring needs no label column.
    """
    indexer = StringIndexer(inputCol=label, outputCol="_y").fit(train)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    rows = tf.transform(indexer.transform(train.withColumn("_tokens", title_tokens(text))))
    lr = LogisticRegression(featuresCol="_tf", labelCol="_y", predictionCol="_pred",
                            regParam=0.01, maxIter=30, family="multinomial")
    return indexer.labels, tf, lr.fit(rows)


def predict_labels(trained, rows: DataFrame, text: str = "title", out: str = "predicted") -> DataFrame:
    labels, tf, model = trained
    scored = model.transform(tf.transform(rows.withColumn("_tokens", title_tokens(text))))
    return IndexToString(inputCol="_pred", outputCol=out, labels=labels).transform(scored)


VIDEO_NUMERIC = ["age_days", "length_sec", "views", "ratings", "comments"]


def video_features(df: DataFrame) -> DataFrame:
    """Log-scaled counts plus the category (and a missing flag), for regression."""
    out = df
    for c in VIDEO_NUMERIC:
        out = out.withColumn(f"_log_{c}", F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))))
    out = out.withColumn("_ratings_per_view", F.col("_log_ratings") - F.col("_log_views"))
    out = out.withColumn("_n_related", F.coalesce(F.size("related"), F.lit(0)).cast("double"))
    # Category levels get a prefix: the indexer rejects an empty level name, and '' is a real category.
    return out.withColumn("_category", F.when(F.col("category").isNull(), F.lit("none"))
                          .otherwise(F.concat(F.lit("c:"), F.col("category"))))


def train_rate_model(train: DataFrame, seed: int = 7):
    idx = StringIndexer(inputCol="_category", outputCol="_cat_idx", handleInvalid="keep")
    enc = OneHotEncoder(inputCol="_cat_idx", outputCol="_cat_vec", handleInvalid="keep")
    feats = [f"_log_{c}" for c in VIDEO_NUMERIC] + ["_ratings_per_view", "_n_related", "_cat_vec"]
    asm = VectorAssembler(inputCols=feats, outputCol="_x", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="_x", labelCol="rate", predictionCol="_pred", maxIter=20,
                       maxDepth=5, stepSize=0.1, seed=seed)
    return Pipeline(stages=[idx, enc, asm, gbt]).fit(video_features(train))


def low_rank_factors(cells: DataFrame, rank: int = 8, max_iter: int = 10, reg: float = 0.05,
                     seed: int = 11):
    """ALS factors of a sparse integer matrix; returns ``(model, row_factors, col_factors)``.

    ALS works on int ids, so only matrices whose indices fit in 32 bits are accepted.
    """
    data = cells.select(F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"),
                        F.col("v").cast("float").alias("v"))
    als = ALS(userCol="i", itemCol="j", ratingCol="v", rank=rank, maxIter=max_iter, regParam=reg,
              nonnegative=False, implicitPrefs=False, coldStartStrategy="drop", seed=seed)
    model = als.fit(data)
    return model, model.userFactors, model.itemFactors


VIDEO_CLUSTER_FEATURES = ["views", "ratings", "comments", "length_sec", "age_days"]


def cluster_videos(df: DataFrame, k: int = 8, seed: int = 3):
    """K-means on standardised log counts, length and age; returns ``(model, assigned rows)``."""
    feats = df
    for c in VIDEO_CLUSTER_FEATURES:
        feats = feats.withColumn(f"_f_{c}", F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))))
    asm = VectorAssembler(inputCols=[f"_f_{c}" for c in VIDEO_CLUSTER_FEATURES], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    km = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=30)
    model = Pipeline(stages=[asm, scaler, km]).fit(feats)
    return model, model.transform(feats)
