WITH ${rule_of_thumb_scores},
cutoffs AS (
    SELECT task, DATE '1970-01-01' + floor(round(quantile_cont(day - DATE '1970-01-01', 0.8), 4))::INT AS cutoff
    FROM scores
    GROUP BY task
)
SELECT task, cutoff,
       count(*) FILTER (day <= cutoff) AS train_rows,
       count(*) FILTER (day > cutoff) AS test_rows,
       count(*) FILTER (day <= cutoff AND label = 1) AS train_positives,
       count(*) FILTER (day > cutoff AND label = 1) AS test_positives,
       greatest(train_rows - train_positives, 1) / greatest(train_positives, 1) AS positive_weight
FROM scores JOIN cutoffs USING (task)
GROUP BY task, cutoff
