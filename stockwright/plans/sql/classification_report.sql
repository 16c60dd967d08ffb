WITH ${rule_of_thumb_scores},
by_class AS (
    SELECT task, class::VARCHAR AS entry, (label = class)::INT AS label, (score >= 0.5)::INT = class AS predicted
    FROM (SELECT *, unnest([0, 1]) AS class FROM scores)
), classes AS (
    SELECT task, entry, ${confusion_and_rates}, tp + fn AS support, (tp + tn) / count(*) AS accuracy
    FROM by_class
    GROUP BY task, entry
    HAVING tp + fp + fn > 0
)
SELECT task, entry, "precision", recall, f1, support, accuracy FROM classes
UNION ALL
SELECT task, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY task
UNION ALL
SELECT task, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY task
