"""Structured Streaming jobs: each reads a folder of arriving Parquet files.

``max_files_per_trigger`` bounds how many new files one micro-batch takes, so a
large backlog is worked off in batches of a known size.

Every job keeps its progress in a checkpoint folder and can be stopped and
started again from it.  Sinks are written per micro-batch with the batch id in
the path or by idempotent upserts, so a batch that is replayed after a failure
writes the same result again instead of adding rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesworks.session import path_exists
from seriesworks.functions import vectors as V
from seriesworks.operators import classifier as C
from seriesworks.operators import metrics as M
from seriesworks.plans.weather import apply_state
from seriesworks.sources import bars as src
from seriesworks.sources import images as I
from seriesworks.sources.tables import read_stream
from seriesworks.sources.weather import WEATHER_COLUMNS
from seriesworks.functions.text import normalize_category


QUARANTINE_SCHEMA = "symbol string, src_file string, line_no int, trade_date date, reason string, batch_id long"

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, checkpoint: str, available_now: bool, spark: SparkSession | None = None,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; a stateful one fixes its number of state partitions and its store here.

    State is kept in RocksDB, on disk, so that seen ids need not fit in executor
    memory. Both settings are taken from the session when a query first starts and
    are kept in its checkpoint, so they are set only for the start (the running
    query works on its own copy of the session) and restored afterwards.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if spark is None or not state_partitions:
        return writer.start()
    settings = {"spark.sql.shuffle.partitions": str(int(state_partitions)), "spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _state_partitions(spark: SparkSession, state_partitions: int | None) -> int:
    return state_partitions or spark.sparkContext.defaultParallelism


# ---------------------------------------------------------------------------
# Stateless streams
# ---------------------------------------------------------------------------

def predicted_labels_stream(spark: SparkSession, source: str, classes: DataFrame, output: str,
                            checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Predicted class of each arriving score row, appended to a Parquet table."""
    scores = read_stream(spark, source, "model_scores", max_files_per_trigger)
    names = classes.select(F.col("label").alias("pred_label"), F.col("class_name").alias("pred_class"))
    out = scores.withColumn("pred_label", V.argmax(F.col("logits"))).join(names, "pred_label", "left")
    out = out.select("score_id", "run_id", "image_id", "pred_label", "pred_class")
    return _start(out.writeStream.format("parquet").option("path", output), checkpoint, available_now)


def replay_features_stream(spark: SparkSession, source: str, bounds: DataFrame, vocabulary: DataFrame,
                           output: str, checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Scale and encode each arriving forecast row with state fitted beforehand."""
    rows = read_stream(spark, source, "weather_fcst", max_files_per_trigger)
    rows = rows.withColumn("weather", normalize_category(F.col("weather")))
    cols = ["fcst_id", "station_id", "obs_date", "humidity_scaled", "max_temp_scaled", "min_temp_scaled",
            "weather_onehot"]
    out = apply_state(rows.select("fcst_id", *WEATHER_COLUMNS), bounds, vocabulary, cols)
    return _start(out.writeStream.format("parquet").option("path", output), checkpoint, available_now)


# ---------------------------------------------------------------------------
# Stateful streams
# ---------------------------------------------------------------------------

def forecast_accuracy_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                             rate: float = 0.1, available_now: bool = True,
                             state_partitions: int | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Tolerance accuracy per (model, target) and overall, kept current as forecasts arrive.

    Seen ``forecast_id`` values are kept in the streaming state, so a repeat,
    also one arriving after a restart, counts once; no row is dropped for
    lateness.  Each batch overwrites the output with the complete result.
    """
    rows = read_stream(spark, source, "forecasts", max_files_per_trigger)
    rows = rows.select("forecast_id", "model_name", "target_name", "truth", "pred")
    unique = rows.dropDuplicates(["forecast_id"])
    flags = M.tolerance_flags(unique, "truth", "pred", rate)
    counts = flags.groupingSets(
        [[F.col("model_name"), F.col("target_name")], []], F.col("model_name"), F.col("target_name")
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_correct")).alias("n_correct"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.select("model_name", "target_name", "n_rows", "n_correct",
                              (F.col("n_correct") / F.col("n_rows")).alias("accuracy"))
        result.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now, spark, _state_partitions(spark, state_partitions))


def land_bars_stream(spark: SparkSession, source: str, clean_path: str, quarantine_path: str,
                     checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land bar files as they arrive, upserting the clean table by (symbol, trade_date).

    Each batch's valid rows are merged with the stored rows of the symbols it
    touches, the winner per (symbol, trade_date) chosen as in batch landing,
    and those symbols' folders are replaced.  Invalid rows are written per
    batch, leaving out rows already quarantined by an earlier batch.

    The merged rows are kept beside the stream's progress until the next batch.
    A batch that failed while it replaced folders starts from them when it runs
    again, so rows of earlier batches survive a half-replaced folder.
    """
    rows = read_stream(spark, source, "quote_bars", max_files_per_trigger)
    kept = os.path.join(checkpoint, "merged")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if not is_kept(batch_id):
            merge(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(kept)
        src.write_by_symbol(spark.read.parquet(kept).drop("batch_id"), clean_path)
        bad = src.quarantined_bars(batch).withColumn("batch_id", F.lit(batch_id))
        q_path = os.path.join(quarantine_path, f"batch_id={batch_id}")
        if path_exists(spark, quarantine_path):
            earlier = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
            earlier = earlier.where(F.col("batch_id") < batch_id)
            bad = bad.join(earlier.select("src_file", "line_no"), ["src_file", "line_no"], "left_anti")
        bad.drop("batch_id").write.mode("overwrite").parquet(q_path)

    def is_kept(batch_id: int) -> bool:
        return path_exists(spark, os.path.join(kept, "_SUCCESS")) and \
            not spark.read.parquet(kept).where(F.col("batch_id") == batch_id).isEmpty()

    def merge(batch: DataFrame) -> DataFrame:
        incoming = src.clean_bars(batch)
        if not path_exists(spark, clean_path):
            return incoming
        # The symbol is worked out once per file, not once per row.
        touched = batch.select("src_file").distinct().select(src.symbol_from_file(F.col("src_file")).alias("symbol"))
        stored = src.read_by_symbol(spark, clean_path).join(touched, "symbol", "left_semi")
        # Both sides have one row per key, and the incoming ones are already partitioned by it: only stored rows move.
        keys, rest = ["symbol", "trade_date"], src.BAR_COLUMNS[2:]
        ranked = F.struct("downloaded_at", "src_file", *[c for c in rest if c not in ("downloaded_at", "src_file")])
        both = incoming.select(*keys, ranked.alias("new")).join(stored.select(*keys, ranked.alias("old")), keys, "full")
        return both.withColumn("w", F.greatest("new", "old")).select(*keys, *[F.col(f"w.{c}").alias(c) for c in rest])

    writer = rows.writeStream.foreachBatch(upsert)
    return _start(writer, checkpoint, available_now)


def score_images_stream(spark: SparkSession, source: str, weights: DataFrame, classes: DataFrame, output: str,
                        quarantine: str, checkpoint: str, available_now: bool = True,
                        state_partitions: int | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score each arriving image once per model of the saved ``weights``; malformed images are quarantined once.

    Seen ``image_id`` values are kept in the streaming state, so repeats and
    rows replayed after a restart add nothing.
    """
    rows = read_stream(spark, source, "image_samples", max_files_per_trigger).dropDuplicates(["image_id"])
    names = classes.select(F.col("label").alias("pred_label"), F.col("class_name").alias("pred_class"))

    def score(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = batch.where(I.well_formed(F.col("pixels")))
        feats = ok.select("image_id", I.pixel_features(F.col("pixels")).alias("features"))
        scored = C.score_saved(feats, weights, "image_id").join(names, "pred_label", "left")
        scored.select("model_name", "image_id", "logits", "pred_label", "pred_class") \
            .write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))
        bad = batch.withColumn("reason", I.malformed_reason(F.col("pixels"))).where(F.col("reason").isNotNull())
        bad.select("image_id", "reason").write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}"))
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(score)
    return _start(writer, checkpoint, available_now, spark, _state_partitions(spark, state_partitions))
