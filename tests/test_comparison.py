"""Tensor changes do not depend on how tensors are cut into chunks."""

from seriesworks.operators.comparison import tensor_changes

SCHEMA = "family string, role string, tensor_name string, chunk int, shape array<int>, v array<double>"


def _chunks(role, name, values, length, shape=None):
    cuts = range(0, max(len(values), 1), length)
    return [("f", role, name, i, shape or [len(values)], values[a:a + length]) for i, a in enumerate(cuts)]


def test_changes_across_unlike_chunks(spark):
    values = [float(i % 7) for i in range(1000)]
    moved = values[:900] + [values[900] + 3.0] + values[901:950] + [values[950] - 4.0] + values[951:]
    rows = (_chunks("base", "w", values, 256) + _chunks("tuned", "w", moved, 100)
            + _chunks("base", "kept", values, 300) + _chunks("tuned", "kept", values, 7)
            + _chunks("base", "gone", values, 256) + _chunks("tuned", "added", values, 256)
            + _chunks("base", "turned", values, 256, [10, 100]) + _chunks("tuned", "turned", values, 256, [100, 10])
            + _chunks("base", "zero", [0.0], 256) + _chunks("tuned", "zero", [2.0], 256)
            + _chunks("base", "empty", [], 256) + _chunks("tuned", "empty", [], 256))
    rows.append(("alone", "base", "w", 0, [1], [1.0]))
    got = {r.tensor_name: r for r in tensor_changes(spark.createDataFrame(rows, SCHEMA), "base", ["tuned", "other"]).collect()}
    assert {n: r.status for n, r in got.items()} == {
        "w": "changed", "kept": "same", "gone": "base only", "added": "tuned only", "turned": "shape differs",
        "zero": "changed", "empty": "same"}
    norm = sum(v * v for v in values) ** 0.5
    assert (got["w"].l2_change, got["w"].max_change) == (5.0, 4.0)
    assert abs(got["w"].relative_change - 5.0 / norm) < 1e-12
    assert (got["zero"].l2_change, got["zero"].relative_change) == (2.0, None)
    assert (got["empty"].l2_change, got["empty"].max_change) == (0.0, 0.0)
    assert got["gone"].l2_change is None and got["turned"].max_change is None
