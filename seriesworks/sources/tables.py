"""Explicit schemas of the raw input tables and a reader that applies them.

Reading with a declared schema keeps the job independent of file-level type
inference and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "symbols": _schema(
        ("symbol", _S), ("company_name", _S), ("exchange", _S), ("sector", _S),
        ("currency", _S), ("listed_on", _DATE), ("delisted_on", _DATE),
    ),
    "quote_bars": _schema(
        ("src_file", _S), ("line_no", _I), ("trade_date", _DATE), ("open", _D),
        ("high", _D), ("low", _D), ("close", _D), ("volume", _L), ("currency", _S),
        ("downloaded_at", _TS),
    ),
    "forecasts": _schema(
        ("forecast_id", _L), ("run_id", _L), ("model_name", _S), ("symbol", _S),
        ("target_name", _S), ("target_date", _DATE), ("horizon", _I), ("truth", _D),
        ("pred", _D), ("issued_at", _TS), ("written_at", _TS),
    ),
    "weather_obs": _schema(
        ("obs_id", _L), ("station_id", _L), ("obs_date", _DATE), ("day", _S),
        ("weather", _S), ("humidity", _D), ("max_temp", _D), ("min_temp", _D),
        ("recorded_at", _TS),
    ),
    "weather_fcst": _schema(
        ("fcst_id", _L), ("station_id", _L), ("obs_date", _DATE), ("day", _S),
        ("weather", _S), ("humidity", _D), ("max_temp", _D), ("min_temp", _D),
        ("issued_at", _TS),
    ),
    "image_classes": _schema(("label", _I), ("class_name", _S)),
    "classifier_weights": _schema(
        ("model_name", _S), ("tensor_name", _S), ("shape", T.ArrayType(_I)),
        ("chunk", _I), ("values", T.ArrayType(_D)),
    ),
    "image_samples": _schema(
        ("image_id", _L), ("split", _S), ("pixels", T.ArrayType(T.ArrayType(_I))),
        ("label", _I),
    ),
    "model_scores": _schema(
        ("score_id", _L), ("run_id", _L), ("image_id", _L), ("batch_id", _L),
        ("logits", T.ArrayType(_D)), ("label", _I),
    ),
    "checkpoint_tensors": _schema(
        ("ckpt_id", _L), ("ckpt_name", _S), ("tensor_name", _S),
        ("shape", T.ArrayType(_I)), ("chunk", _I), ("values", T.ArrayType(_D)),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet dataset each)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None):
    """Read a folder of Parquet files of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)
