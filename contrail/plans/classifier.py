"""Predicting a report's flight status from how it moves.

A decision tree learns ``status`` from altitude, speed and vertical speed on
accepted reports whose status is known, and labels the reports whose status
is null. Training and scoring are Spark ML stages, so both scale out with
the data; missing measures are filled with the training median.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.lineage import cut_lineage
from contrail.plans import pipeline as P
from contrail.schemas import MESSAGE_ID_COLUMNS

FEATURES = ["alt", "speed", "v_speed"]
_FILLED = [f"_{c}" for c in FEATURES]


def _features(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"_{c}") for c in FEATURES])


def fit_status_model(labelled: DataFrame, max_depth: int = 6, seed: int = 7) -> PipelineModel:
    """Fit the status model on rows with a known status."""
    indexer = StringIndexer(inputCol="status", outputCol="_label", handleInvalid="skip")
    stages = [
        Imputer(inputCols=_FILLED, outputCols=_FILLED, strategy="median"),
        VectorAssembler(inputCols=_FILLED, outputCol="_features", handleInvalid="keep"),
        indexer,
        DecisionTreeClassifier(featuresCol="_features", labelCol="_label", predictionCol="_pred", maxDepth=max_depth, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(_features(labelled))
    imputer, assembler, indexer_model, tree = model.stages
    # Scoring skips the label indexer, so rows without a status are kept.
    to_status = IndexToString(inputCol="_pred", outputCol="predicted_status", labels=indexer_model.labels)
    return PipelineModel(stages=[imputer, assembler, tree, to_status])


def predict_status(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_status`` to rows; the model's helper columns are dropped."""
    scored = model.transform(_features(rows))
    return scored.drop(*_FILLED, "_features", "_label", "rawPrediction", "probability", "_pred")


def status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with a null status, labelled with the predicted status."""
    # Each fitting step reads the rows again.
    rows = cut_lineage(P.conformed(spark, data_dir).select(*MESSAGE_ID_COLUMNS, "reg_number", "status", *FEATURES))
    model = fit_status_model(rows.where(F.col("status").isNotNull()))
    unknown = rows.where(F.col("status").isNull())
    return predict_status(model, unknown).select("partition_id", "msg_offset", "msg_ts", "reg_number", "alt", "speed", "v_speed", "predicted_status")
