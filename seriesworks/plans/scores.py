"""Evaluation of stored classifier outputs (one row of logits per scored image)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.functions import vectors as V
from seriesworks.operators import metrics as M
from seriesworks.session import fresh_dir
from seriesworks.sources.tables import read_table


def _classes(spark, tables_dir):
    return read_table(spark, tables_dir, "image_classes")


def label_predictions(scores: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``pred_label`` (first index of the largest logit) and its class name."""
    with_label = scores.withColumn("pred_label", V.argmax(F.col("logits")))
    names = classes.select(F.col("label").alias("pred_label"), F.col("class_name").alias("pred_class"))
    return with_label.join(names, "pred_label", "left")


def predicted_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = read_table(spark, tables_dir, "model_scores").select("score_id", "run_id", "image_id", "logits")
    classes = _classes(spark, tables_dir)
    names = classes.select(F.col("label").alias("pred_label"), F.col("class_name").alias("pred_class"))
    out = scores.withColumn("pred_label", V.argmax(F.col("logits"))).join(names, "pred_label", "left")
    return out.select("score_id", "run_id", "image_id", "pred_label", "pred_class")


def _kept(spark, tables_dir):
    scores = read_table(spark, tables_dir, "model_scores")
    kept = scores.where(F.col("logits").isNotNull() & F.col("label").isNotNull())
    return kept.withColumn("pred_label", V.argmax(F.col("logits")))


def evaluate_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = read_table(spark, tables_dir, "model_scores")
    return M.classifier_summary(scores, ["run_id"], batch="batch_id")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir).groupBy("run_id", "label", "pred_label").agg(
        F.count(F.lit(1)).alias("n"))


def per_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    per = _kept(spark, tables_dir).groupBy("run_id", "label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("pred_label") == F.col("label")).alias("n_correct"),
    )
    out = per.join(_classes(spark, tables_dir), "label", "left")
    return out.select("run_id", "label", "class_name", "n_rows", "n_correct",
                      (F.col("n_correct") / F.col("n_rows")).alias("accuracy"))


def score_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = read_table(spark, tables_dir, "model_scores").select("score_id", "logits")
    return scores.select("score_id", V.softmax(F.col("logits")).alias("probs"),
                         V.sigmoid(F.col("logits")).alias("sigmoid"))


def vector_columns(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Logits spread over one column per class for tabular tools, and packed again.

    Missing logits give missing columns, and the other way round. Vectors of
    another length are written aside as ``score_id, length``.
    """
    scores = read_table(spark, tables_dir, "model_scores").select("score_id", "logits")
    fits = F.col("logits").isNull() | (F.size("logits") == size)
    scores.where(~fits).select("score_id", F.size("logits").alias("length")).write.parquet(fresh_dir(spark, "vector-quarantine"))
    names = [f"logit_{j}" for j in range(size)]
    spread = scores.where(fits).select("score_id", *[F.get("logits", F.lit(j)).alias(c) for j, c in enumerate(names)])
    return spread.withColumn("logits", F.when(F.coalesce(*names).isNotNull(), F.array(*names)))
