"""Fraud models with Spark ML: a gradient-boosted classifier and geographic hot spots.

Features come from the transaction fields with built-in expressions (category, hour of
day, amount, cardholder age, gender, city size, home-to-merchant distance). Training,
scoring and clustering are Spark ML estimators, so they run distributed over the
partitions of the input; nothing is collected to the Spark driver except fitted model
parameters (trees and centres).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.fields import haversine_km

NUMERIC_FEATURES = ("hour", "amount", "log_amount", "age_years", "log_city_pop", "distance_km", "night")
CATEGORICAL_FEATURES = ("category_key", "gender_key")
MISSING = -1.0


def _or_missing(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(MISSING))


def transaction_features(typed: DataFrame) -> DataFrame:
    """Adds model features to typed transactions (history-table types)."""
    ts = F.col("trans_date_trans_time")
    amt = F.col("amt").cast("double")
    hour = F.hour(ts)
    age = F.datediff(F.to_date(ts), F.col("dob")) / F.lit(365.25)
    dist = haversine_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
    return typed.select(
        "*",
        _or_missing(hour).alias("hour"),
        _or_missing(amt).alias("amount"),
        _or_missing(F.log1p(F.greatest(amt, F.lit(0.0)))).alias("log_amount"),
        _or_missing(age).alias("age_years"),
        _or_missing(F.log1p(F.greatest(F.col("city_pop").cast("double"), F.lit(0.0)))).alias("log_city_pop"),
        _or_missing(dist).alias("distance_km"),
        F.when((hour >= 22) | (hour < 4), 1.0).otherwise(0.0).alias("night"),
        F.lower(F.trim(F.coalesce(F.col("category"), F.lit("")))).alias("category_key"),
        F.upper(F.trim(F.coalesce(F.col("gender"), F.lit("")))).alias("gender_key"),
    )


def classifier_pipeline(max_iter: int = 20, max_depth: int = 5, seed: int = 7) -> Pipeline:
    """Category and gender as fraud rates, feature assembly and a gradient-boosted tree classifier.

    The rates come from the training rows, so any number of categories makes one numeric feature.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL_FEATURES
    ]
    encoder = TargetEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_rate" for c in CATEGORICAL_FEATURES],
        labelCol="label",
        targetType="binary",
        handleInvalid="keep",
        smoothing=20.0,
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *[f"{c}_rate" for c in CATEGORICAL_FEATURES]],
        outputCol="features",
        handleInvalid="keep",
    )
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        maxDepth=max_depth,
        maxBins=64,
        seed=seed,
    )
    return Pipeline(stages=[*indexers, encoder, assembler, gbt])


def train_classifier(labelled: DataFrame, **params) -> PipelineModel:
    """Fits the classifier on typed transactions with a boolean ``label`` column."""
    data = transaction_features(labelled).withColumn("label", F.col("label").cast("double"))
    return classifier_pipeline(**params).fit(data)


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the fitted trees, in feature order."""
    names = [*NUMERIC_FEATURES, *[f"{c}_rate" for c in CATEGORICAL_FEATURES]]
    weights = model.stages[-1].featureImportances.toArray()
    return [(n, float(w)) for n, w in zip(names, weights)]


def score(model: PipelineModel, typed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """[keep..., fraud_score]: the model's fraud probability in [0, 1]."""
    scored = model.transform(transaction_features(typed))
    return scored.select(*keep, vector_to_array("probability")[1].alias("fraud_score"))


def area_under_roc(scored: DataFrame, score_col: str = "fraud_score", label_col: str = "label") -> float:
    """Area under the ROC curve of ``score_col`` against a boolean ``label_col``."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC"
    )
    return float(evaluator.evaluate(scored.withColumn(label_col, F.col(label_col).cast("double"))))


def held_out(trans_num: Column) -> Column:
    """Held-out split by transaction number: last hex digit 'f', or no number at all."""
    return F.coalesce(trans_num.endswith("f") | (trans_num == ""), F.lit(True))


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def location_clusters(points: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """[cluster, center_lat, center_long, fraud_count, mean_distance_km] of k geographic hot spots.

    Without points there are no rows.

    Points (columns lat, long in degrees) become unit vectors on the sphere, so k-means
    distances follow great circles; centres are projected back to latitude and longitude.
    """
    x, y, z = _unit_vector(F.col("lat"), F.col("long"))
    vecs = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(
        points.select("lat", "long", x.alias("x"), y.alias("y"), z.alias("z"))
    )
    if vecs.isEmpty():
        columns = "cluster int, center_lat double, center_long double, fraud_count bigint, mean_distance_km double"
        return points.sparkSession.createDataFrame([], columns)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vecs)
    assigned = model.transform(vecs)
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("fraud_count"),
        F.avg("x").alias("cx"),
        F.avg("y").alias("cy"),
        F.avg("z").alias("cz"),
    )
    norm = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    centers = per.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.degrees(F.asin(F.col("cz") / norm)).alias("center_lat"),
        F.degrees(F.atan2(F.col("cy"), F.col("cx"))).alias("center_long"),
        "fraud_count",
    )
    spread = (
        assigned.join(centers, "cluster")
        .select(
            "cluster",
            haversine_km(F.col("lat"), F.col("long"), F.col("center_lat"), F.col("center_long")).alias("d"),
        )
        .groupBy("cluster")
        .agg(F.avg("d").alias("mean_distance_km"))
    )
    return centers.join(spread, "cluster").orderBy("cluster")
