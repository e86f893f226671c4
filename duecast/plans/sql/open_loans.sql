-- uses: label_months
SELECT label_month, loanid,
       (SELECT max(i.paid_date) FROM loan_installments i
        WHERE i.loanid = unfinished.loanid AND i.paid_date < unfinished.start_ms) AS lastpaymentdate
FROM (
    SELECT DISTINCT label_month, start_ms, loanid
    FROM label_months
    JOIN loan_installments ON paid_date IS NULL OR paid_date >= start_ms) AS unfinished
