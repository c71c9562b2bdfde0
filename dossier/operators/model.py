"""Reject-decision model and risk segments over the applicant feature matrix (Spark ML).

Both fit distributed Spark ML estimators on the feature rows; nothing is
collected to the driver except the fitted coefficients and cluster centres.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.operators.applicants import NUMERIC_FEATURES


def training_flag(matrix: DataFrame) -> DataFrame:
    """Training rows: a known label and an even 17th character of the identity number."""
    digit = F.substring("idCard", 17, 1)
    return matrix.withColumn("in_training", F.col("label").isNotNull() & digit.isin("0", "2", "4", "6", "8"))


def _features_as_double(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"x_{c}") for c in NUMERIC_FEATURES])


def decision_model(matrix: DataFrame, model_dir: str | None = None, seed: int = 7) -> tuple[DataFrame, float]:
    """Fit a logistic regression for label = 'Reject' on training rows; score every row.

    Missing features are filled with medians learned from training rows. Returns
    (idCard, in_training, p_reject) and the area under the ROC curve on labelled
    rows held out from training. With ``model_dir`` the fitted pipeline and its
    feature list are saved there.
    """
    df = _features_as_double(training_flag(matrix)).withColumn(
        "y", (F.col("label") == "Reject").cast("double"))
    inputs = [f"x_{c}" for c in NUMERIC_FEATURES]
    filled = [f"f_{c}" for c in NUMERIC_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.01),
    ])
    train = df.where("in_training")
    model: PipelineModel = pipeline.fit(train)
    scored = model.transform(df).withColumn("p_reject", vector_to_array("probability")[1])
    held_out = scored.where(F.col("label").isNotNull() & ~F.col("in_training"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_reject", labelCol="y", metricName="areaUnderROC").evaluate(held_out)
    if model_dir is not None:
        model.write().overwrite().save(f"{model_dir}/pipeline")
        meta = json.dumps({"features": NUMERIC_FEATURES, "label": "label = 'Reject'", "held_out_auc": auc, "seed": seed})
        spark = matrix.sparkSession
        spark.createDataFrame([(meta,)], "value STRING").coalesce(1).write.mode("overwrite").text(f"{model_dir}/meta")
    return scored.select("idCard", "in_training", "p_reject"), auc


def applicant_segments(matrix: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster applicants into k risk segments with k-means on standardised, median-filled features.

    Returns idCard, segment, distance to the segment centre and the label.
    """
    df = _features_as_double(matrix)
    inputs = [f"x_{c}" for c in NUMERIC_FEATURES]
    filled = [f"f_{c}" for c in NUMERIC_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(df)
    centres = model.stages[-1].clusterCenters()
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    out = model.transform(df).withColumn("fv", vector_to_array("features"))
    dist = F.sqrt(F.aggregate(
        F.zip_with("fv", F.element_at(centre_col, F.col("segment") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return out.select("idCard", F.col("segment").cast("int").alias("segment"), dist.alias("distance"), "label")
