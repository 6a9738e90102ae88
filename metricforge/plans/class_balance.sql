-- Share of each credit decision among complete applications.
WITH c AS (
  SELECT * FROM applications
  WHERE age IS NOT NULL AND NOT isnan(age) AND gender IS NOT NULL AND NOT isnan(gender)
    AND region IS NOT NULL AND NOT isnan(region) AND month_income IS NOT NULL AND NOT isnan(month_income)
    AND closed_creds IS NOT NULL AND NOT isnan(closed_creds) AND closed_cred_sum IS NOT NULL AND NOT isnan(closed_cred_sum)
    AND active_cred_sum IS NOT NULL AND NOT isnan(active_cred_sum)
    AND active_cred_sum_overdue IS NOT NULL AND NOT isnan(active_cred_sum_overdue)
    AND active_cred_max_overdue IS NOT NULL AND NOT isnan(active_cred_max_overdue)
    AND active_cred_day_overdue IS NOT NULL AND NOT isnan(active_cred_day_overdue)
    AND first_loan IS NOT NULL AND NOT isnan(first_loan) AND first_days_quant IS NOT NULL AND NOT isnan(first_days_quant)
    AND loan_cost_all IS NOT NULL AND NOT isnan(loan_cost_all) AND expert IS NOT NULL AND NOT isnan(expert)
)
SELECT expert, CAST(count(*) AS BIGINT) AS rows, round_even(100.0 * count(*) / sum(count(*)) OVER (), 3) AS pct
FROM c GROUP BY expert
