-- Missing values per column of the applications, columns with any.
WITH t AS (
  SELECT * FROM (SELECT count(*) AS n,
    count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE client_id IS NULL) AS client_id,
    count(*) FILTER (WHERE order_date IS NULL) AS order_date,
    count(*) FILTER (WHERE cost_all IS NULL OR isnan(cost_all)) AS cost_all,
    count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age, count(*) FILTER (WHERE gender IS NULL OR isnan(gender)) AS gender,
    count(*) FILTER (WHERE region IS NULL OR isnan(region)) AS region,
    count(*) FILTER (WHERE month_income IS NULL OR isnan(month_income)) AS month_income,
    count(*) FILTER (WHERE closed_creds IS NULL OR isnan(closed_creds)) AS closed_creds,
    count(*) FILTER (WHERE closed_cred_sum IS NULL OR isnan(closed_cred_sum)) AS closed_cred_sum,
    count(*) FILTER (WHERE active_cred_sum IS NULL OR isnan(active_cred_sum)) AS active_cred_sum,
    count(*) FILTER (WHERE active_cred_sum_overdue IS NULL OR isnan(active_cred_sum_overdue)) AS active_cred_sum_overdue,
    count(*) FILTER (WHERE active_cred_max_overdue IS NULL OR isnan(active_cred_max_overdue)) AS active_cred_max_overdue,
    count(*) FILTER (WHERE active_cred_day_overdue IS NULL OR isnan(active_cred_day_overdue)) AS active_cred_day_overdue,
    count(*) FILTER (WHERE first_loan IS NULL OR isnan(first_loan)) AS first_loan,
    count(*) FILTER (WHERE first_days_quant IS NULL OR isnan(first_days_quant)) AS first_days_quant,
    count(*) FILTER (WHERE loan_cost_all IS NULL OR isnan(loan_cost_all)) AS loan_cost_all,
    count(*) FILTER (WHERE expert IS NULL OR isnan(expert)) AS expert
  FROM applications) w
  UNPIVOT (missing FOR column_name IN (order_id, client_id, order_date, cost_all, age, gender, region, month_income,
           closed_creds, closed_cred_sum, active_cred_sum, active_cred_sum_overdue, active_cred_max_overdue,
           active_cred_day_overdue, first_loan, first_days_quant, loan_cost_all, expert))
)
SELECT column_name, CAST(missing AS BIGINT) AS missing, round_even(100.0 * missing / n, 1) AS pct FROM t WHERE missing > 0
