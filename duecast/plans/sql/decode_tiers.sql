-- uses: indicator_inputs, tiers
SELECT label_month, loanid, category AS decoded_tier, pay_status
FROM training_set
LEFT JOIN (SELECT category FROM indicator_inputs JOIN tiers ON category = tier
           WHERE source_column = 'overdue_tiers') ON category = overdue_tiers
