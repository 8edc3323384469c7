"""Reference SQL (DuckDB dialect) for the stored-score evaluation jobs."""

PREDICTED_LABELS_SQL = """
SELECT s.score_id, s.run_id, s.image_id, p.pred_label, c.class_name AS pred_class
FROM model_scores s
CROSS JOIN LATERAL (SELECT (list_position(s.logits, list_max(s.logits)) - 1)::INT AS pred_label) p
LEFT JOIN image_classes c ON c.label = p.pred_label
"""

_KEPT = """
SELECT *, (list_position(logits, list_max(logits)) - 1)::INT AS pred_label,
  ln(list_sum(list_transform(logits, lambda x: exp(x)))) - logits[label + 1] AS loss
FROM model_scores WHERE logits IS NOT NULL AND label IS NOT NULL
"""

EVALUATE_CLASSIFIER_SQL = f"""
WITH k AS ({_KEPT}),
runs AS (SELECT run_id, count(*) FILTER (WHERE logits IS NULL OR label IS NULL)::BIGINT AS n_skipped
         FROM model_scores GROUP BY run_id),
per_run AS (SELECT run_id, count(*)::BIGINT AS n_rows,
              (count(*) FILTER (WHERE pred_label = label))::DOUBLE / count(*) AS accuracy,
              avg(loss) AS mean_loss FROM k GROUP BY run_id),
per_batch AS (SELECT run_id, batch_id, avg(loss) AS m FROM k GROUP BY run_id, batch_id),
batch_mean AS (SELECT run_id, avg(m) AS batch_mean_loss FROM per_batch GROUP BY run_id)
SELECT r.run_id, coalesce(p.n_rows, 0)::BIGINT AS n_rows, r.n_skipped, p.accuracy, p.mean_loss, b.batch_mean_loss
FROM runs r LEFT JOIN per_run p USING (run_id) LEFT JOIN batch_mean b USING (run_id)
"""

CONFUSION_MATRIX_SQL = f"""
WITH k AS ({_KEPT})
SELECT run_id, label, pred_label, count(*)::BIGINT AS n FROM k GROUP BY ALL
"""

PER_CLASS_ACCURACY_SQL = f"""
WITH k AS ({_KEPT})
SELECT k.run_id, k.label, any_value(c.class_name) AS class_name, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE k.pred_label = k.label)::BIGINT AS n_correct,
  (count(*) FILTER (WHERE k.pred_label = k.label))::DOUBLE / count(*) AS accuracy
FROM k LEFT JOIN image_classes c ON c.label = k.label GROUP BY k.run_id, k.label
"""

SCORE_PROBABILITIES_SQL = """
SELECT score_id,
  list_transform(logits, lambda x: exp(x - list_max(logits))
    / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS probs,
  list_transform(logits, lambda x: 1.0 / (1.0 + exp(-x))) AS sigmoid
FROM model_scores
"""
