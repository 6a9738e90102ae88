-- Complete applications with the loan ratio and four right-closed equal-width bin codes.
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
r AS (SELECT min(age) AS lo_age, max(age) AS hi_age, min(month_income) AS lo_month_income,
             max(month_income) AS hi_month_income, min(active_cred_day_overdue) AS lo_active_cred_day_overdue,
             max(active_cred_day_overdue) AS hi_active_cred_day_overdue, min(first_days_quant) AS lo_first_days_quant,
             max(first_days_quant) AS hi_first_days_quant FROM c)
SELECT order_id, gender, region, closed_creds, closed_cred_sum, active_cred_sum, active_cred_sum_overdue, first_loan,
       CASE WHEN loan_cost_all <> 0 THEN first_loan / loan_cost_all END AS ratio,
       CAST(CASE WHEN r.hi_age = r.lo_age THEN 0 ELSE CAST(age > 1 * ((r.hi_age - r.lo_age) / 5) + r.lo_age AS INTEGER) + CAST(age > 2 * ((r.hi_age - r.lo_age) / 5) + r.lo_age AS INTEGER) + CAST(age > 3 * ((r.hi_age - r.lo_age) / 5) + r.lo_age AS INTEGER) + CAST(age > 4 * ((r.hi_age - r.lo_age) / 5) + r.lo_age AS INTEGER) END AS INTEGER) AS age_bin, CAST(CASE WHEN r.hi_month_income = r.lo_month_income THEN 0 ELSE CAST(month_income > 1 * ((r.hi_month_income - r.lo_month_income) / 5) + r.lo_month_income AS INTEGER) + CAST(month_income > 2 * ((r.hi_month_income - r.lo_month_income) / 5) + r.lo_month_income AS INTEGER) + CAST(month_income > 3 * ((r.hi_month_income - r.lo_month_income) / 5) + r.lo_month_income AS INTEGER) + CAST(month_income > 4 * ((r.hi_month_income - r.lo_month_income) / 5) + r.lo_month_income AS INTEGER) END AS INTEGER) AS month_income_bin, CAST(CASE WHEN r.hi_active_cred_day_overdue = r.lo_active_cred_day_overdue THEN 0 ELSE CAST(active_cred_day_overdue > 1 * ((r.hi_active_cred_day_overdue - r.lo_active_cred_day_overdue) / 5) + r.lo_active_cred_day_overdue AS INTEGER) + CAST(active_cred_day_overdue > 2 * ((r.hi_active_cred_day_overdue - r.lo_active_cred_day_overdue) / 5) + r.lo_active_cred_day_overdue AS INTEGER) + CAST(active_cred_day_overdue > 3 * ((r.hi_active_cred_day_overdue - r.lo_active_cred_day_overdue) / 5) + r.lo_active_cred_day_overdue AS INTEGER) + CAST(active_cred_day_overdue > 4 * ((r.hi_active_cred_day_overdue - r.lo_active_cred_day_overdue) / 5) + r.lo_active_cred_day_overdue AS INTEGER) END AS INTEGER) AS active_cred_day_overdue_bin, CAST(CASE WHEN r.hi_first_days_quant = r.lo_first_days_quant THEN 0 ELSE CAST(first_days_quant > 1 * ((r.hi_first_days_quant - r.lo_first_days_quant) / 5) + r.lo_first_days_quant AS INTEGER) + CAST(first_days_quant > 2 * ((r.hi_first_days_quant - r.lo_first_days_quant) / 5) + r.lo_first_days_quant AS INTEGER) + CAST(first_days_quant > 3 * ((r.hi_first_days_quant - r.lo_first_days_quant) / 5) + r.lo_first_days_quant AS INTEGER) + CAST(first_days_quant > 4 * ((r.hi_first_days_quant - r.lo_first_days_quant) / 5) + r.lo_first_days_quant AS INTEGER) END AS INTEGER) AS first_days_quant_bin, expert
FROM c, r
