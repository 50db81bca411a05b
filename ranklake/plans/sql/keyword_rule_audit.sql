WITH flags AS (
    SELECT keyword, verdict, contains(name, keyword) AS flagged FROM food_keywords LEFT JOIN verdicts ON true
    UNION ALL
    SELECT whole.keyword, verdict, EXISTS (FROM food_keywords k WHERE contains(name, k.keyword))
    FROM (SELECT '(any)' AS keyword) whole LEFT JOIN verdicts ON true
)
SELECT keyword,
       count(*) FILTER (flagged AND verdict = 1) AS true_positives,
       count(*) FILTER (flagged AND verdict = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND verdict = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND verdict = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM flags GROUP BY keyword
