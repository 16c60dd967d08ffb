WITH ${rule_of_thumb_scores},
ranked AS (
    SELECT *, score >= 0.5 AS predicted,
           rank() OVER rising + (count(*) OVER (PARTITION BY task, score) - 1) / 2 AS middle_rank,
           avg(label) OVER falling AS precision_from_here
    FROM scores
    WINDOW rising AS (PARTITION BY task ORDER BY score), falling AS (PARTITION BY task ORDER BY score DESC)
)
SELECT task, ${confusion_and_rates},
       if(min(label) < max(label), (avg(middle_rank) FILTER (label = 1) - (tp + fn + 1) / 2) / (fp + tn), 0) AS roc_auc,
       if(min(label) < max(label), avg(precision_from_here) FILTER (label = 1), 0) AS pr_auc
FROM ranked
GROUP BY task
