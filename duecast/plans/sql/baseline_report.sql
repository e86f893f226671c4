-- uses: baseline_confusion_matrix
WITH classes AS (
    SELECT segment, class_label, support, correct,
           coalesce(correct / nullif(claimed, 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (
        SELECT segment, class_label,
               sum(n_rows) FILTER (actual = class_label) AS support,
               sum(n_rows) FILTER (predicted = class_label) AS claimed,
               sum(n_rows) FILTER (actual = class_label AND predicted = class_label) AS correct
        FROM (SELECT *, unnest([0, 1]) AS class_label FROM baseline_confusion_matrix)
        GROUP BY segment, class_label))
SELECT * REPLACE (CAST(support AS BIGINT) AS support)
FROM (
    SELECT segment, CAST(class_label AS VARCHAR) AS report_row,
           p AS precision_score, r AS recall_score, f AS f1_score, support
    FROM classes
    UNION ALL
    SELECT segment, 'accuracy', sum(correct) / sum(support) AS share, share, share, sum(support)
    FROM classes GROUP BY segment
    UNION ALL
    SELECT segment, 'macro avg', avg(p), avg(r), avg(f), sum(support)
    FROM classes GROUP BY segment
    UNION ALL
    SELECT segment, 'weighted avg', sum(p * support) / sum(support),
           sum(r * support) / sum(support), sum(f * support) / sum(support), sum(support)
    FROM classes GROUP BY segment)
