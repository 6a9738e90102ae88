-- Measures most negatively and most positively correlated with the credit decision.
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
),
d AS (SELECT *, CASE WHEN loan_cost_all <> 0 THEN first_loan / loan_cost_all END AS ratio FROM c),
r AS (SELECT * FROM (SELECT 'age' AS column_name, CASE WHEN count(age) >= 2 AND var_pop(age) > 0 AND var_pop(expert) > 0 THEN corr(age, expert) END AS r FROM d WHERE age IS NOT NULL
  UNION ALL SELECT 'gender' AS column_name, CASE WHEN count(gender) >= 2 AND var_pop(gender) > 0 AND var_pop(expert) > 0 THEN corr(gender, expert) END AS r FROM d WHERE gender IS NOT NULL
  UNION ALL SELECT 'region' AS column_name, CASE WHEN count(region) >= 2 AND var_pop(region) > 0 AND var_pop(expert) > 0 THEN corr(region, expert) END AS r FROM d WHERE region IS NOT NULL
  UNION ALL SELECT 'month_income' AS column_name, CASE WHEN count(month_income) >= 2 AND var_pop(month_income) > 0 AND var_pop(expert) > 0 THEN corr(month_income, expert) END AS r FROM d WHERE month_income IS NOT NULL
  UNION ALL SELECT 'closed_creds' AS column_name, CASE WHEN count(closed_creds) >= 2 AND var_pop(closed_creds) > 0 AND var_pop(expert) > 0 THEN corr(closed_creds, expert) END AS r FROM d WHERE closed_creds IS NOT NULL
  UNION ALL SELECT 'closed_cred_sum' AS column_name, CASE WHEN count(closed_cred_sum) >= 2 AND var_pop(closed_cred_sum) > 0 AND var_pop(expert) > 0 THEN corr(closed_cred_sum, expert) END AS r FROM d WHERE closed_cred_sum IS NOT NULL
  UNION ALL SELECT 'active_cred_sum' AS column_name, CASE WHEN count(active_cred_sum) >= 2 AND var_pop(active_cred_sum) > 0 AND var_pop(expert) > 0 THEN corr(active_cred_sum, expert) END AS r FROM d WHERE active_cred_sum IS NOT NULL
  UNION ALL SELECT 'active_cred_sum_overdue' AS column_name, CASE WHEN count(active_cred_sum_overdue) >= 2 AND var_pop(active_cred_sum_overdue) > 0 AND var_pop(expert) > 0 THEN corr(active_cred_sum_overdue, expert) END AS r FROM d WHERE active_cred_sum_overdue IS NOT NULL
  UNION ALL SELECT 'active_cred_day_overdue' AS column_name, CASE WHEN count(active_cred_day_overdue) >= 2 AND var_pop(active_cred_day_overdue) > 0 AND var_pop(expert) > 0 THEN corr(active_cred_day_overdue, expert) END AS r FROM d WHERE active_cred_day_overdue IS NOT NULL
  UNION ALL SELECT 'first_loan' AS column_name, CASE WHEN count(first_loan) >= 2 AND var_pop(first_loan) > 0 AND var_pop(expert) > 0 THEN corr(first_loan, expert) END AS r FROM d WHERE first_loan IS NOT NULL
  UNION ALL SELECT 'first_days_quant' AS column_name, CASE WHEN count(first_days_quant) >= 2 AND var_pop(first_days_quant) > 0 AND var_pop(expert) > 0 THEN corr(first_days_quant, expert) END AS r FROM d WHERE first_days_quant IS NOT NULL
  UNION ALL SELECT 'ratio' AS column_name, CASE WHEN count(ratio) >= 2 AND var_pop(ratio) > 0 AND var_pop(expert) > 0 THEN corr(ratio, expert) END AS r FROM d WHERE ratio IS NOT NULL) WHERE r IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY r, column_name) AS lo, row_number() OVER (ORDER BY r DESC, column_name) AS hi FROM r)
SELECT 'lowest' AS side, CAST(lo AS INTEGER) AS rank, column_name, r FROM ranked WHERE lo <= 4
UNION ALL SELECT 'highest', CAST(hi AS INTEGER), column_name, r FROM ranked WHERE hi <= 4
