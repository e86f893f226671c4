-- uses: installments
-- What each loan owes in the scoring month.
SELECT loanid, sum(amount) AS owed
FROM installments
WHERE due_day < DATE '2021-05-01' AND (paid_day IS NULL OR paid_day >= DATE '2021-04-01')
GROUP BY loanid
