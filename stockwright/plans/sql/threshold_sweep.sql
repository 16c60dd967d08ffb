WITH ${rule_of_thumb_scores},
tried AS (
    SELECT *, score >= threshold_pct / 100 AS predicted
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM scores)
)
SELECT task, threshold_pct, ${confusion_and_rates}
FROM tried
GROUP BY task, threshold_pct
