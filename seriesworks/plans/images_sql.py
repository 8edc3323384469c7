"""Reference SQL (DuckDB dialect) for the image jobs."""

# Well-formed images, one row per image_id, as 784 features in [0, 1].
PIXELS_TO_FEATURES_SQL = """
WITH u AS (SELECT DISTINCT ON (image_id) * FROM image_samples)
SELECT image_id, split, label, list_transform(flatten(pixels), lambda p: p::DOUBLE / 255.0) AS features
FROM u
WHERE len(pixels) = 28 AND list_bool_and(list_transform(pixels, lambda r: coalesce(len(r) = 28, false)))
"""

SHUFFLE_ROWS_SQL = f"""
WITH f AS ({PIXELS_TO_FEATURES_SQL})
SELECT image_id, label,
  (row_number() OVER (ORDER BY md5('0:0:' || image_id::VARCHAR), image_id) - 1)::BIGINT AS pos
FROM f WHERE split = 'train'
"""

MINIBATCHES_SQL = f"""
WITH s AS ({SHUFFLE_ROWS_SQL})
SELECT image_id, label, (pos // 64)::BIGINT AS batch_id, (pos % 64)::INT AS pos_in_batch FROM s
"""

MINIBATCHES_DROP_LAST_SQL = f"""
WITH s AS ({SHUFFLE_ROWS_SQL}), n AS (SELECT count(*) AS total FROM s)
SELECT image_id, label, (pos // 64)::BIGINT AS batch_id, (pos % 64)::INT AS pos_in_batch
FROM s, n WHERE pos < total - total % 64
"""

# Weights of every saved model, one row per value: layer, kind, row o and column j of the tensor.
_WEIGHT_VALUES = """
WITH w AS (SELECT DISTINCT ON (model_name, tensor_name, chunk) * FROM classifier_weights),
placed AS (
  SELECT model_name, tensor_name, shape, "values",
    coalesce(sum(len("values")) OVER (PARTITION BY model_name, tensor_name ORDER BY chunk
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
  FROM w
),
vals AS (
  SELECT model_name, CAST(regexp_extract(tensor_name, 'layer([0-9]+)', 1) AS INT) AS layer,
    regexp_extract(tensor_name, '(weight|bias)$', 1) AS kind, shape, offs,
    unnest("values") AS v, unnest(range(len("values"))) AS j
  FROM placed
)
SELECT model_name, layer, kind,
  CASE WHEN kind = 'weight' THEN (offs + j) // shape[2] ELSE offs + j END AS o,
  CASE WHEN kind = 'weight' THEN (offs + j) % shape[2] END AS i, v
FROM vals
"""


def _layer(src: str, layer: int, relu: bool) -> str:
    act = "greatest(s, 0.0)" if relu else "s"
    return f"""
  SELECT model_name, image_id, o AS j, {act} AS x FROM (
    SELECT h.model_name, h.image_id, w.o, sum(h.x * w.v) + any_value(b.v) AS s
    FROM {src} h JOIN wv w ON w.model_name = h.model_name AND w.layer = {layer} AND w.kind = 'weight' AND w.i = h.j
    JOIN wv b ON b.model_name = h.model_name AND b.layer = {layer} AND b.kind = 'bias' AND b.o = w.o
    GROUP BY h.model_name, h.image_id, w.o)"""


SCORE_CLASSIFIER_SQL = f"""
WITH f AS ({PIXELS_TO_FEATURES_SQL}),
wv AS ({_WEIGHT_VALUES}),
models AS (SELECT DISTINCT model_name FROM wv),
x0 AS (
  SELECT m.model_name, f.image_id, unnest(range(len(f.features))) AS j, unnest(f.features) AS x
  FROM f CROSS JOIN models m
),
h1 AS ({_layer("x0", 1, True)}),
h2 AS ({_layer("h1", 2, True)}),
z AS ({_layer("h2", 3, False)}),
logits AS (SELECT model_name, image_id, list(x ORDER BY j) AS logits FROM z GROUP BY model_name, image_id)
SELECT l.model_name, l.image_id, l.logits,
  (list_position(l.logits, list_max(l.logits)) - 1)::INT AS pred_label, c.class_name AS pred_class
FROM logits l LEFT JOIN image_classes c ON c.label = list_position(l.logits, list_max(l.logits)) - 1
"""

TEST_SAVED_CLASSIFIER_SQL = f"""
WITH s AS ({SCORE_CLASSIFIER_SQL}),
f AS ({PIXELS_TO_FEATURES_SQL})
SELECT s.model_name, f.split, count(*)::BIGINT AS n_rows,
  avg(CASE WHEN s.pred_label = f.label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
  avg(ln(list_sum(list_transform(s.logits, lambda q: exp(q)))) - s.logits[f.label + 1]) AS mean_loss
FROM s JOIN f USING (image_id) WHERE f.label IS NOT NULL
GROUP BY s.model_name, f.split
"""
