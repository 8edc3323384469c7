"""Physical plans: native jobs run without Python workers and without single-partition windows."""

import re

import pytest

from seriesworks.plans import bars, checkpoints, forecasts, scores, weather
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

NATIVE = [
    bars.bar_quality_report, bars.select_history, bars.bollinger_bands, bars.bollinger_breakouts, bars.vortex,
    bars.awesome_oscillator, bars.choppiness, bars.true_range, bars.sma, bars.rolling_high_low,
    bars.sliding_windows, bars.stock_training_windows, bars.bar_quarantine,
    forecasts.accuracy_by_horizon, forecasts.rounded_band_accuracy, forecasts.symmetric_band_accuracy,
    forecasts.mean_squared_error, forecasts.to_local_time, forecasts.forecast_error_by_horizon,
    weather.replay_weather_features, weather.minmax_fit_by_group, weather.minmax_scale_by_group,
    weather.replay_station_bounds, weather.onehot_columns, weather.build_training_windows,
    weather.weather_forecast_error,
    scores.predicted_labels, scores.evaluate_classifier, scores.confusion_matrix, scores.per_class_accuracy,
    scores.score_probabilities,
    checkpoints.vector_slice, checkpoints.vector_set, checkpoints.vector_concat, checkpoints.vector_arithmetic,
    checkpoints.vector_total, checkpoints.pairwise_dot, checkpoints.append_rows,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_have_no_python_stage_or_single_partition(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(bars.select_history(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date,2019-01-01)" in plan
    plan = _plan(forecasts.mean_squared_error(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<forecast_id:bigint,run_id:bigint,model_name:string,target_name:string," \
           "truth:double,pred:double>" in plan
    assert "SortAggregate" not in plan
    for job in (bars.bar_quality_report, bars.bar_quarantine):
        assert "SortAggregate" not in _plan(job(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("job, read", [(bars.atr_ema, ["high", "low", "close"]), (bars.macd_crossovers, ["close"])],
                         ids=["atr_ema", "macd_crossovers"])
def test_series_are_shuffled_with_the_columns_that_are_read(spark, job, read):
    passed = re.search(r"FlatMapGroupsInPandas .*?, run\((.*?)\)", _plan(job(spark, data_dir("sf0.01")))).group(1)
    assert re.findall(r"(\w+)#", passed) == ["symbol", "trade_date", *read]
