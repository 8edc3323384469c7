"""Forecast, weather, score, image and checkpoint jobs against their reference SQL."""

import os

import pytest

from seriesworks.plans import checkpoints, forecasts, images, scores, weather
from seriesworks.plans import checkpoints_sql as CQ
from seriesworks.plans import forecasts_sql as FQ
from seriesworks.plans import images_sql as IQ
from seriesworks.plans import scores_sql as SQ
from seriesworks.plans import weather_sql as WQ
from tests.compare import compare, duck
from tests.conftest import data_dir

MT = ["model_name", "target_name"]
SD = ["station_id", "obs_date"]
FTC = ["family", "tensor_name", "chunk"]
CASES = [
    ("forecast_accuracy_report", forecasts.forecast_accuracy_report, FQ.FORECAST_ACCURACY_REPORT_SQL, MT),
    ("accuracy_by_horizon", forecasts.accuracy_by_horizon, FQ.ACCURACY_BY_HORIZON_SQL, ["model_name", "horizon"]),
    ("rounded_band_accuracy", forecasts.rounded_band_accuracy, FQ.ROUNDED_BAND_ACCURACY_SQL, MT),
    ("symmetric_band_accuracy", forecasts.symmetric_band_accuracy, FQ.SYMMETRIC_BAND_ACCURACY_SQL, MT),
    ("worst_forecast_symbols", forecasts.worst_forecast_symbols, FQ.WORST_FORECAST_SYMBOLS_SQL, ["rank"]),
    ("mean_squared_error", forecasts.mean_squared_error, FQ.MEAN_SQUARED_ERROR_SQL, ["run_id"]),
    ("forecast_error_by_horizon", forecasts.forecast_error_by_horizon, FQ.FORECAST_ERROR_BY_HORIZON_SQL,
     ["model_name", "horizon"]),
    ("to_local_time", forecasts.to_local_time, FQ.TO_LOCAL_TIME_SQL, ["forecast_id"]),
    ("prepare_weather_features", weather.prepare_weather_features, WQ.PREPARE_WEATHER_FEATURES_SQL, SD),
    ("replay_weather_features", weather.replay_weather_features, WQ.REPLAY_WEATHER_FEATURES_SQL, SD),
    ("fitted_state_roundtrip", weather.fitted_state_roundtrip, WQ.FITTED_STATE_ROUNDTRIP_SQL, SD),
    ("minmax_fit_by_group", weather.minmax_fit_by_group, WQ.MINMAX_FIT_BY_GROUP_SQL, ["station_id"]),
    ("minmax_scale_by_group", weather.minmax_scale_by_group, WQ.MINMAX_SCALE_BY_GROUP_SQL, SD),
    ("replay_station_bounds", weather.replay_station_bounds, WQ.REPLAY_STATION_BOUNDS_SQL, SD),
    ("onehot_columns", weather.onehot_columns, WQ.ONEHOT_COLUMNS_SQL, SD),
    ("onehot_columns_positional", weather.onehot_columns_positional, WQ.ONEHOT_COLUMNS_POSITIONAL_SQL, SD),
    ("build_training_windows", weather.build_training_windows, WQ.BUILD_TRAINING_WINDOWS_SQL,
     ["station_id", "start_date"]),
    ("weather_forecast_error", weather.weather_forecast_error, WQ.WEATHER_FORECAST_ERROR_SQL, ["station_id"]),
    ("predicted_labels", scores.predicted_labels, SQ.PREDICTED_LABELS_SQL, ["score_id"]),
    ("evaluate_classifier", scores.evaluate_classifier, SQ.EVALUATE_CLASSIFIER_SQL, ["run_id"]),
    ("confusion_matrix", scores.confusion_matrix, SQ.CONFUSION_MATRIX_SQL, ["run_id", "label", "pred_label"]),
    ("per_class_accuracy", scores.per_class_accuracy, SQ.PER_CLASS_ACCURACY_SQL, ["run_id", "label"]),
    ("score_probabilities", scores.score_probabilities, SQ.SCORE_PROBABILITIES_SQL, ["score_id"]),
    ("pixels_to_features", images.pixels_to_features, IQ.PIXELS_TO_FEATURES_SQL, ["image_id"]),
    ("shuffle_rows", images.shuffle_rows, IQ.SHUFFLE_ROWS_SQL, ["image_id"]),
    ("minibatches", images.minibatches, IQ.MINIBATCHES_SQL, ["image_id"]),
    ("minibatches_drop_last", images.minibatches_drop_last, IQ.MINIBATCHES_DROP_LAST_SQL, ["image_id"]),
    ("score_classifier", images.score_classifier, IQ.SCORE_CLASSIFIER_SQL, ["model_name", "image_id"]),
    ("test_saved_classifier", images.test_saved_classifier, IQ.TEST_SAVED_CLASSIFIER_SQL, ["model_name", "split"]),
    ("vector_slice", checkpoints.vector_slice, CQ.VECTOR_SLICE_SQL, ["ckpt_id", "tensor_name", "chunk"]),
    ("vector_set", checkpoints.vector_set, CQ.VECTOR_SET_SQL, ["ckpt_id", "tensor_name", "chunk"]),
    ("vector_concat", checkpoints.vector_concat, CQ.VECTOR_CONCAT_SQL, FTC),
    ("vector_arithmetic", checkpoints.vector_arithmetic, CQ.VECTOR_ARITHMETIC_SQL, FTC),
    ("vector_total", checkpoints.vector_total, CQ.VECTOR_TOTAL_SQL, ["ckpt_id"]),
    ("pairwise_dot", checkpoints.pairwise_dot, CQ.PAIRWISE_DOT_SQL, ["ckpt_id", "tensor_name", "chunk_a", "chunk_b"]),
    ("compare_checkpoints", checkpoints.compare_checkpoints, CQ.COMPARE_CHECKPOINTS_SQL,
     ["family", "tuned", "tensor_name"]),
    ("append_rows", checkpoints.append_rows, CQ.APPEND_ROWS_SQL, []),
    ("merge_checkpoints", checkpoints.merge_checkpoints, CQ.MERGE_CHECKPOINTS_SQL, FTC),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, where, name, job, sql, keys):
    tables = data_dir(where) if where != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    problems = compare(job(spark, tables), duck(tables), sql, keys)
    assert not problems, "\n".join(problems)
