-- uses: training_set, last_activity, month_over_month_change, three_month_volatility
SELECT label_month, loanid, pay_status, last_activity_date, COLUMNS('_change$'), COLUMNS('_std$')
FROM training_set
JOIN last_activity USING (label_month, loanid)
JOIN month_over_month_change USING (label_month, loanid)
LEFT JOIN three_month_volatility USING (label_month, loanid)
