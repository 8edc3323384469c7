"""Image jobs: features, seeded shuffling, minibatches, and saved-classifier scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.functions import vectors as V
from seriesworks.operators import batching as B
from seriesworks.operators import classifier as C
from seriesworks.plans.training import class_names, load_classifier, save_classifier
from seriesworks.session import fresh_dir
from seriesworks.sources import images as I
from seriesworks.sources.tables import read_table

BATCH_SIZE = 64


def pixels_to_features(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    """784 features in [0, 1] per well-formed image; malformed ids written with a reason."""
    images = read_table(spark, tables_dir, "image_samples")
    if quarantine:
        path = fresh_dir(spark, "image-quarantine")
        I.quarantined_images(images).write.parquet(path)
    return I.image_features(images)


def _train_images(spark, tables_dir):
    labels = I.image_labels(read_table(spark, tables_dir, "image_samples"))
    return labels.where(F.col("split") == F.lit("train")).select("image_id", "label")


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 0, epoch: int = 0) -> DataFrame:
    """Seeded permutation of the well-formed training images."""
    ranked = B.seeded_rank(_train_images(spark, tables_dir), "image_id", seed, epoch)
    return ranked.select("image_id", "label", "pos")


def minibatches(spark: SparkSession, tables_dir: str, drop_last: bool = False) -> DataFrame:
    ranked = shuffle_rows(spark, tables_dir)
    out = B.minibatches(ranked, BATCH_SIZE, drop_last=drop_last)
    return out.select("image_id", "label", "batch_id", "pos_in_batch")


def minibatches_drop_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minibatches(spark, tables_dir, drop_last=True)


def score_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logits and predicted class of every well-formed image; malformed ids written with a reason."""
    feats = pixels_to_features(spark, tables_dir)
    scored = C.score_saved(feats, read_table(spark, tables_dir, "classifier_weights"), "image_id")
    classes = read_table(spark, tables_dir, "image_classes").select(
        F.col("label").alias("pred_label"), "class_name")
    out = scored.join(classes, "pred_label", "left")
    return out.select("model_name", "image_id", "logits", "pred_label",
                      F.col("class_name").alias("pred_class"))


def test_saved_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and mean cross-entropy per saved model and split on labelled images."""
    feats = I.image_features(read_table(spark, tables_dir, "image_samples")).where(F.col("label").isNotNull())
    scored = C.score_saved(feats, read_table(spark, tables_dir, "classifier_weights"), "image_id", keep=["image_id", "split", "label"])
    loss = V.cross_entropy(F.col("logits"), F.col("label"))
    return scored.groupBy("model_name", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("pred_label") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(loss).alias("mean_loss"),
    )


def label_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of all images outside the training split, by a classifier fitted on that split.

    An image gets the class whose mean training image is nearest. That is one
    dense layer, saved and scored like any other classifier, with its loss and
    accuracy on the test images beside it. Without training images there are no rows.
    """
    feats = pixels_to_features(spark, tables_dir)
    classes = read_table(spark, tables_dir, "image_classes")
    known = feats.join(classes.select("label"), "label", "left_semi")
    labels, layer = C.nearest_means(known.where("split = 'train'"))
    if not labels:
        return spark.createDataFrame([], "image_id bigint, split string, label int, pred_label int, pred_class string")
    path = fresh_dir(spark, "labelling")
    save_classifier(spark, [layer], {"labels": labels, "classes": class_names(classes, labels)}, path)

    layers, parameters = load_classifier(spark, path)
    names = spark.createDataFrame(list(enumerate(zip(parameters["labels"], parameters["classes"]))), "place int, c struct<label:int,name:string>")
    others = feats.where("split IS NULL OR split <> 'train' OR label IS NULL").unionByName(
        feats.where("split = 'train' AND label IS NOT NULL").join(classes.select("label"), "label", "left_anti").select(feats.columns))
    scored = C.score_dense(others, {"means": layers}, keep=["image_id", "split", "label"])
    scored = scored.join(names, scored["pred_label"] == names["place"])
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("label"))
    tested = scored.where("split = 'test'").withColumn("place", place.cast("int") - 1).where("place >= 0")
    tested.agg(F.avg(V.cross_entropy(F.col("logits"), F.col("place"))).alias("test_loss"),
               F.avg((F.col("place") == F.col("pred_label")).cast("double")).alias("test_accuracy")).write.parquet(f"{path}/log")
    return scored.select("image_id", "split", "label", F.col("c.label").alias("pred_label"), F.col("c.name").alias("pred_class"))
