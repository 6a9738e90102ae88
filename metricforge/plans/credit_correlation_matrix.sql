-- Pearson correlation of every ordered pair of credit measures over complete rows.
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
SELECT 'age' AS col_a, 'age' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(age) > 0 THEN corr(age, age) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(gender) > 0 THEN corr(age, gender) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'region' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(region) > 0 THEN corr(age, region) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(month_income) > 0 THEN corr(age, month_income) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(closed_creds) > 0 THEN corr(age, closed_creds) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(age, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(age, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(age, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(age, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(age, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(first_loan) > 0 THEN corr(age, first_loan) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(first_days_quant) > 0 THEN corr(age, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(age, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'age' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(expert) > 0 THEN corr(age, expert) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'age' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(age) > 0 THEN corr(gender, age) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(gender) > 0 THEN corr(gender, gender) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'region' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(region) > 0 THEN corr(gender, region) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(month_income) > 0 THEN corr(gender, month_income) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(closed_creds) > 0 THEN corr(gender, closed_creds) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(gender, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(gender, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(gender, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(gender, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(gender, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(first_loan) > 0 THEN corr(gender, first_loan) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(first_days_quant) > 0 THEN corr(gender, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(gender, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'gender' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(gender) > 0 AND var_pop(expert) > 0 THEN corr(gender, expert) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'age' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(age) > 0 THEN corr(region, age) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(gender) > 0 THEN corr(region, gender) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'region' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(region) > 0 THEN corr(region, region) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(month_income) > 0 THEN corr(region, month_income) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(closed_creds) > 0 THEN corr(region, closed_creds) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(region, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(region, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(region, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(region, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(region, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(first_loan) > 0 THEN corr(region, first_loan) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(first_days_quant) > 0 THEN corr(region, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(region, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'region' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(region) > 0 AND var_pop(expert) > 0 THEN corr(region, expert) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'age' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(age) > 0 THEN corr(month_income, age) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(gender) > 0 THEN corr(month_income, gender) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'region' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(region) > 0 THEN corr(month_income, region) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(month_income) > 0 THEN corr(month_income, month_income) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(closed_creds) > 0 THEN corr(month_income, closed_creds) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(month_income, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(month_income, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(month_income, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(month_income, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(month_income, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(first_loan) > 0 THEN corr(month_income, first_loan) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(first_days_quant) > 0 THEN corr(month_income, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(month_income, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'month_income' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(month_income) > 0 AND var_pop(expert) > 0 THEN corr(month_income, expert) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'age' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(age) > 0 THEN corr(closed_creds, age) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(gender) > 0 THEN corr(closed_creds, gender) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'region' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(region) > 0 THEN corr(closed_creds, region) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(month_income) > 0 THEN corr(closed_creds, month_income) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(closed_creds) > 0 THEN corr(closed_creds, closed_creds) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(closed_creds, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(closed_creds, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(closed_creds, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(closed_creds, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(closed_creds, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(first_loan) > 0 THEN corr(closed_creds, first_loan) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(first_days_quant) > 0 THEN corr(closed_creds, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(closed_creds, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'closed_creds' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(closed_creds) > 0 AND var_pop(expert) > 0 THEN corr(closed_creds, expert) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'age' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(age) > 0 THEN corr(closed_cred_sum, age) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(gender) > 0 THEN corr(closed_cred_sum, gender) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'region' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(region) > 0 THEN corr(closed_cred_sum, region) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(month_income) > 0 THEN corr(closed_cred_sum, month_income) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(closed_creds) > 0 THEN corr(closed_cred_sum, closed_creds) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(closed_cred_sum, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(closed_cred_sum, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(closed_cred_sum, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(closed_cred_sum, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(closed_cred_sum, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(first_loan) > 0 THEN corr(closed_cred_sum, first_loan) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(first_days_quant) > 0 THEN corr(closed_cred_sum, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(closed_cred_sum, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'closed_cred_sum' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(closed_cred_sum) > 0 AND var_pop(expert) > 0 THEN corr(closed_cred_sum, expert) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'age' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(age) > 0 THEN corr(active_cred_sum, age) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(gender) > 0 THEN corr(active_cred_sum, gender) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'region' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(region) > 0 THEN corr(active_cred_sum, region) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(month_income) > 0 THEN corr(active_cred_sum, month_income) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(closed_creds) > 0 THEN corr(active_cred_sum, closed_creds) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(active_cred_sum, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(active_cred_sum, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(active_cred_sum, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(active_cred_sum, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(active_cred_sum, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(first_loan) > 0 THEN corr(active_cred_sum, first_loan) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(first_days_quant) > 0 THEN corr(active_cred_sum, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(active_cred_sum, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(active_cred_sum) > 0 AND var_pop(expert) > 0 THEN corr(active_cred_sum, expert) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'age' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(age) > 0 THEN corr(active_cred_sum_overdue, age) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(gender) > 0 THEN corr(active_cred_sum_overdue, gender) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'region' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(region) > 0 THEN corr(active_cred_sum_overdue, region) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(month_income) > 0 THEN corr(active_cred_sum_overdue, month_income) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(closed_creds) > 0 THEN corr(active_cred_sum_overdue, closed_creds) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(active_cred_sum_overdue, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(active_cred_sum_overdue, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(active_cred_sum_overdue, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(active_cred_sum_overdue, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(active_cred_sum_overdue, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(first_loan) > 0 THEN corr(active_cred_sum_overdue, first_loan) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(first_days_quant) > 0 THEN corr(active_cred_sum_overdue, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(active_cred_sum_overdue, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'active_cred_sum_overdue' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(active_cred_sum_overdue) > 0 AND var_pop(expert) > 0 THEN corr(active_cred_sum_overdue, expert) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'age' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(age) > 0 THEN corr(active_cred_max_overdue, age) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(gender) > 0 THEN corr(active_cred_max_overdue, gender) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'region' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(region) > 0 THEN corr(active_cred_max_overdue, region) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(month_income) > 0 THEN corr(active_cred_max_overdue, month_income) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(closed_creds) > 0 THEN corr(active_cred_max_overdue, closed_creds) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(active_cred_max_overdue, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(active_cred_max_overdue, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(active_cred_max_overdue, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(active_cred_max_overdue, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(active_cred_max_overdue, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(first_loan) > 0 THEN corr(active_cred_max_overdue, first_loan) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(first_days_quant) > 0 THEN corr(active_cred_max_overdue, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(active_cred_max_overdue, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'active_cred_max_overdue' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(active_cred_max_overdue) > 0 AND var_pop(expert) > 0 THEN corr(active_cred_max_overdue, expert) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'age' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(age) > 0 THEN corr(active_cred_day_overdue, age) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(gender) > 0 THEN corr(active_cred_day_overdue, gender) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'region' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(region) > 0 THEN corr(active_cred_day_overdue, region) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(month_income) > 0 THEN corr(active_cred_day_overdue, month_income) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(closed_creds) > 0 THEN corr(active_cred_day_overdue, closed_creds) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(active_cred_day_overdue, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(active_cred_day_overdue, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(active_cred_day_overdue, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(active_cred_day_overdue, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(active_cred_day_overdue, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(first_loan) > 0 THEN corr(active_cred_day_overdue, first_loan) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(first_days_quant) > 0 THEN corr(active_cred_day_overdue, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(active_cred_day_overdue, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(active_cred_day_overdue) > 0 AND var_pop(expert) > 0 THEN corr(active_cred_day_overdue, expert) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'age' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(age) > 0 THEN corr(first_loan, age) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(gender) > 0 THEN corr(first_loan, gender) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'region' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(region) > 0 THEN corr(first_loan, region) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(month_income) > 0 THEN corr(first_loan, month_income) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(closed_creds) > 0 THEN corr(first_loan, closed_creds) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(first_loan, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(first_loan, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(first_loan, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(first_loan, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(first_loan, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(first_loan) > 0 THEN corr(first_loan, first_loan) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(first_days_quant) > 0 THEN corr(first_loan, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(first_loan, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'first_loan' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(first_loan) > 0 AND var_pop(expert) > 0 THEN corr(first_loan, expert) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'age' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(age) > 0 THEN corr(first_days_quant, age) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(gender) > 0 THEN corr(first_days_quant, gender) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'region' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(region) > 0 THEN corr(first_days_quant, region) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(month_income) > 0 THEN corr(first_days_quant, month_income) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(closed_creds) > 0 THEN corr(first_days_quant, closed_creds) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(first_days_quant, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(first_days_quant, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(first_days_quant, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(first_days_quant, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(first_days_quant, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(first_loan) > 0 THEN corr(first_days_quant, first_loan) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(first_days_quant) > 0 THEN corr(first_days_quant, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(first_days_quant, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'first_days_quant' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(first_days_quant) > 0 AND var_pop(expert) > 0 THEN corr(first_days_quant, expert) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'age' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(age) > 0 THEN corr(loan_cost_all, age) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(gender) > 0 THEN corr(loan_cost_all, gender) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'region' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(region) > 0 THEN corr(loan_cost_all, region) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(month_income) > 0 THEN corr(loan_cost_all, month_income) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(closed_creds) > 0 THEN corr(loan_cost_all, closed_creds) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(loan_cost_all, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(loan_cost_all, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(loan_cost_all, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(loan_cost_all, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(loan_cost_all, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(first_loan) > 0 THEN corr(loan_cost_all, first_loan) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(first_days_quant) > 0 THEN corr(loan_cost_all, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(loan_cost_all, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'loan_cost_all' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(loan_cost_all) > 0 AND var_pop(expert) > 0 THEN corr(loan_cost_all, expert) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'age' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(age) > 0 THEN corr(expert, age) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'gender' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(gender) > 0 THEN corr(expert, gender) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'region' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(region) > 0 THEN corr(expert, region) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'month_income' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(month_income) > 0 THEN corr(expert, month_income) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'closed_creds' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(closed_creds) > 0 THEN corr(expert, closed_creds) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'closed_cred_sum' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(closed_cred_sum) > 0 THEN corr(expert, closed_cred_sum) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'active_cred_sum' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(active_cred_sum) > 0 THEN corr(expert, active_cred_sum) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'active_cred_sum_overdue' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(active_cred_sum_overdue) > 0 THEN corr(expert, active_cred_sum_overdue) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'active_cred_max_overdue' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(active_cred_max_overdue) > 0 THEN corr(expert, active_cred_max_overdue) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'active_cred_day_overdue' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(active_cred_day_overdue) > 0 THEN corr(expert, active_cred_day_overdue) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'first_loan' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(first_loan) > 0 THEN corr(expert, first_loan) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'first_days_quant' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(first_days_quant) > 0 THEN corr(expert, first_days_quant) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'loan_cost_all' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(loan_cost_all) > 0 THEN corr(expert, loan_cost_all) END AS r FROM c
  UNION ALL SELECT 'expert' AS col_a, 'expert' AS col_b, CASE WHEN var_pop(expert) > 0 AND var_pop(expert) > 0 THEN corr(expert, expert) END AS r FROM c
