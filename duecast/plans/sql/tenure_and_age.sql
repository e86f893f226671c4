-- uses: history
SELECT label_month, loanid,
       (start_ms - issued) // 2592000000 AS loan_tenure,
       (start_ms - issued) // 86400000 AS loan_tenure_days,
       (issued - born) // 31104000000 AS age_at_issue,
       CASE WHEN loan_tenure <= 2 THEN 1 ELSE 0 END AS is_new
FROM (
    SELECT label_month, loanid, start_ms,
           first(issuedate ORDER BY snapshot_month) AS issued,
           first(birthdate ORDER BY issuedate DESC, snapshot_month) FILTER (issuedate IS NOT NULL)
               AS born
    FROM history
    GROUP BY ALL)
