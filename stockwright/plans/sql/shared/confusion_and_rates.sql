count(*) FILTER (predicted AND label = 1) AS tp,
count(*) FILTER (predicted AND label = 0) AS fp,
count(*) FILTER (NOT predicted AND label = 1) AS fn,
count(*) FILTER (NOT predicted AND label = 0) AS tn,
tp / greatest(tp + fp, 1) AS "precision",
tp / greatest(tp + fn, 1) AS recall,
2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
