"""Reference SQL (DuckDB dialect) for the checkpoint jobs."""

# Chunk vectors: one row per (ckpt_id, tensor_name, chunk), with family and role.
CHUNK_VECTORS_SQL = """
SELECT ckpt_id, ckpt_name, tensor_name, shape, chunk, "values" AS v,
  regexp_extract(ckpt_name, '[^-]*$') AS family, regexp_extract(ckpt_name, '^(.*)-[^-]*$', 1) AS role
FROM (SELECT DISTINCT ON (ckpt_id, tensor_name, chunk) * FROM checkpoint_tensors)
"""

VECTOR_SLICE_SQL = f"""
WITH c AS ({CHUNK_VECTORS_SQL})
SELECT ckpt_id, tensor_name, chunk, v[1] AS first_value,
  CASE WHEN len(v) >= 4 THEN v[len(v) - 3:len(v)] ELSE v END AS tail
FROM c
"""

VECTOR_SET_SQL = f"""
WITH c AS ({CHUNK_VECTORS_SQL})
SELECT ckpt_id, tensor_name, chunk,
  list_transform(range(1, len(v) + 1), lambda j: CASE WHEN j = 2 THEN 0.0 ELSE v[j] END) AS v_set,
  list_transform(v, lambda x: 0.0) AS zeros
FROM c
"""

_PAIRS = f"""
c AS ({CHUNK_VECTORS_SQL}),
pairs AS (
  SELECT a.family, a.tensor_name, a.chunk, a.v AS a, b.v AS b
  FROM c a JOIN c b ON a.family = b.family AND a.tensor_name = b.tensor_name AND a.chunk = b.chunk
  WHERE a.role = 'base' AND b.role = 'tuned-a'
)"""

VECTOR_CONCAT_SQL = f"""
WITH {_PAIRS.strip()}
SELECT family, tensor_name, chunk, list_concat(a, b) AS v FROM pairs
"""

VECTOR_ARITHMETIC_SQL = f"""
WITH {_PAIRS.strip()}
SELECT family, tensor_name, chunk,
  CASE WHEN len(a) = len(b) THEN list_transform(range(1, len(a) + 1), lambda j: a[j] * b[j]) END AS prod,
  CASE WHEN len(a) = len(b) THEN list_transform(range(1, len(a) + 1), lambda j: a[j] + b[j]) END AS "sum",
  list_transform(a, lambda x: x + 1.0) AS plus_one
FROM pairs
"""

VECTOR_TOTAL_SQL = f"""
WITH c AS ({CHUNK_VECTORS_SQL})
SELECT ckpt_id, any_value(ckpt_name) AS ckpt_name, sum(list_sum(v)) AS total, sum(len(v))::BIGINT AS n_values
FROM c GROUP BY ckpt_id
"""

PAIRWISE_DOT_SQL = f"""
WITH c AS ({CHUNK_VECTORS_SQL})
SELECT a.ckpt_id, a.tensor_name, a.chunk AS chunk_a, b.chunk AS chunk_b,
  list_sum(list_transform(range(1, len(a.v) + 1), lambda j: a.v[j] * b.v[j])) AS dot
FROM c a JOIN c b ON a.ckpt_id = b.ckpt_id AND a.tensor_name = b.tensor_name AND len(a.v) = len(b.v)
"""

COMPARE_CHECKPOINTS_SQL = f"""
WITH c AS ({CHUNK_VECTORS_SQL}),
whole AS (
  SELECT family, role, tensor_name, any_value(shape) AS shape, flatten(list(v ORDER BY chunk)) AS v
  FROM c GROUP BY family, role, tensor_name
),
pairs AS (
  SELECT DISTINCT a.family, b.role AS tuned FROM whole a JOIN whole b ON a.family = b.family
  WHERE a.role = 'base' AND b.role IN ('tuned-a', 'tuned-b')
),
names AS (
  SELECT DISTINCT p.family, p.tuned, w.tensor_name
  FROM pairs p JOIN whole w ON w.family = p.family AND (w.role = 'base' OR w.role = p.tuned)
),
both_sides AS (
  SELECT n.*, a.v AS a, b.v AS b,
    CASE WHEN b.v IS NULL THEN 'base only' WHEN a.v IS NULL THEN 'tuned only'
         WHEN a.shape <> b.shape OR len(a.v) <> len(b.v) THEN 'shape differs'
         WHEN a.v = b.v THEN 'same' ELSE 'changed' END AS status
  FROM names n
  LEFT JOIN whole a ON a.family = n.family AND a.tensor_name = n.tensor_name AND a.role = 'base'
  LEFT JOIN whole b ON b.family = n.family AND b.tensor_name = n.tensor_name AND b.role = n.tuned
),
changes AS (
  SELECT *, CASE WHEN status IN ('same', 'changed')
    THEN list_transform(range(1, len(a) + 1), lambda j: b[j] - a[j]) END AS d
  FROM both_sides
)
SELECT family, tuned, tensor_name, status,
  sqrt(list_sum(list_transform(d, lambda x: x * x))) AS l2_change,
  list_max(list_transform(d, lambda x: abs(x))) AS max_change,
  sqrt(list_sum(list_transform(d, lambda x: x * x)))
    / nullif(sqrt(list_sum(list_transform(a, lambda x: x * x))), 0) AS relative_change
FROM changes
"""

APPEND_ROWS_SQL = """
SELECT CASE WHEN regexp_extract(ckpt_name, '^(.*)-[^-]*$', 1) = 'tuned-a' THEN 0 ELSE 1 END AS source,
  ckpt_id, tensor_name, chunk, "values"
FROM checkpoint_tensors
WHERE regexp_extract(ckpt_name, '^(.*)-[^-]*$', 1) IN ('tuned-a', 'tuned-b')
"""

MERGE_CHECKPOINTS_SQL = f"""
WITH c AS ({CHUNK_VECTORS_SQL}),
a AS (SELECT * FROM c WHERE role = 'base'), b AS (SELECT * FROM c WHERE role = 'tuned-b'),
ka AS (SELECT DISTINCT family, tensor_name FROM a), kb AS (SELECT DISTINCT family, tensor_name FROM b),
keys AS (
  SELECT coalesce(ka.family, kb.family) AS family, coalesce(ka.tensor_name, kb.tensor_name) AS tensor_name,
    ka.family IS NOT NULL AS in_a, kb.family IS NOT NULL AS in_b
  FROM ka FULL OUTER JOIN kb ON ka.family = kb.family AND ka.tensor_name = kb.tensor_name
),
rules AS (
  SELECT *, CASE WHEN in_a AND in_b AND contains(tensor_name, 'model') AND NOT contains(tensor_name, 'first_stage_model')
                   THEN 'blend'
                 WHEN in_a THEN 'a'
                 WHEN contains(tensor_name, 'model') THEN 'b' END AS source
  FROM keys
)
SELECT r.family, r.tensor_name, a.chunk, a.shape,
  list_transform(range(1, len(a.v) + 1), lambda j: 0.5 * a.v[j] + 0.5 * b.v[j]) AS "values", r.source
FROM rules r JOIN a USING (family, tensor_name) JOIN b ON b.family = r.family AND b.tensor_name = r.tensor_name
  AND b.chunk = a.chunk
WHERE r.source = 'blend'
UNION ALL
SELECT r.family, r.tensor_name, a.chunk, a.shape, a.v, r.source
FROM rules r JOIN a USING (family, tensor_name) WHERE r.source = 'a'
UNION ALL
SELECT r.family, r.tensor_name, b.chunk, b.shape, b.v, r.source
FROM rules r JOIN b USING (family, tensor_name) WHERE r.source = 'b'
"""
