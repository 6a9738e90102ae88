-- Column profile of the credit applications.
SELECT column_name, data_type, CAST(rows AS BIGINT) AS rows, CAST(non_null AS BIGINT) AS non_null,
       CAST(distinct_values AS BIGINT) AS distinct_values, min_num, max_num, min_text, max_text
FROM (SELECT 'order_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(CASE WHEN NOT isnan(CAST(order_id AS DOUBLE)) THEN CAST(order_id AS DOUBLE) END) AS non_null, count(DISTINCT CASE WHEN NOT isnan(CAST(order_id AS DOUBLE)) THEN CAST(order_id AS DOUBLE) END) AS distinct_values, min(CASE WHEN NOT isnan(CAST(order_id AS DOUBLE)) THEN CAST(order_id AS DOUBLE) END) AS min_num, max(CASE WHEN NOT isnan(CAST(order_id AS DOUBLE)) THEN CAST(order_id AS DOUBLE) END) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications
UNION ALL SELECT 'client_id', 'bigint', count(*), count(CASE WHEN NOT isnan(CAST(client_id AS DOUBLE)) THEN CAST(client_id AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(client_id AS DOUBLE)) THEN CAST(client_id AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(client_id AS DOUBLE)) THEN CAST(client_id AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(client_id AS DOUBLE)) THEN CAST(client_id AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'order_date' AS column_name, 'string' AS data_type, count(*) AS rows, count(order_date) AS non_null, count(DISTINCT order_date) AS distinct_values, CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num, min(order_date) AS min_text, max(order_date) AS max_text FROM applications
UNION ALL SELECT 'cost_all', 'double', count(*), count(CASE WHEN NOT isnan(CAST(cost_all AS DOUBLE)) THEN CAST(cost_all AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(cost_all AS DOUBLE)) THEN CAST(cost_all AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(cost_all AS DOUBLE)) THEN CAST(cost_all AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(cost_all AS DOUBLE)) THEN CAST(cost_all AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'age', 'double', count(*), count(CASE WHEN NOT isnan(CAST(age AS DOUBLE)) THEN CAST(age AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(age AS DOUBLE)) THEN CAST(age AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(age AS DOUBLE)) THEN CAST(age AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(age AS DOUBLE)) THEN CAST(age AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'gender', 'double', count(*), count(CASE WHEN NOT isnan(CAST(gender AS DOUBLE)) THEN CAST(gender AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(gender AS DOUBLE)) THEN CAST(gender AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(gender AS DOUBLE)) THEN CAST(gender AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(gender AS DOUBLE)) THEN CAST(gender AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'region', 'double', count(*), count(CASE WHEN NOT isnan(CAST(region AS DOUBLE)) THEN CAST(region AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(region AS DOUBLE)) THEN CAST(region AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(region AS DOUBLE)) THEN CAST(region AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(region AS DOUBLE)) THEN CAST(region AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'month_income', 'double', count(*), count(CASE WHEN NOT isnan(CAST(month_income AS DOUBLE)) THEN CAST(month_income AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(month_income AS DOUBLE)) THEN CAST(month_income AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(month_income AS DOUBLE)) THEN CAST(month_income AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(month_income AS DOUBLE)) THEN CAST(month_income AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'closed_creds', 'double', count(*), count(CASE WHEN NOT isnan(CAST(closed_creds AS DOUBLE)) THEN CAST(closed_creds AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(closed_creds AS DOUBLE)) THEN CAST(closed_creds AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(closed_creds AS DOUBLE)) THEN CAST(closed_creds AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(closed_creds AS DOUBLE)) THEN CAST(closed_creds AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'closed_cred_sum', 'double', count(*), count(CASE WHEN NOT isnan(CAST(closed_cred_sum AS DOUBLE)) THEN CAST(closed_cred_sum AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(closed_cred_sum AS DOUBLE)) THEN CAST(closed_cred_sum AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(closed_cred_sum AS DOUBLE)) THEN CAST(closed_cred_sum AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(closed_cred_sum AS DOUBLE)) THEN CAST(closed_cred_sum AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'active_cred_sum', 'double', count(*), count(CASE WHEN NOT isnan(CAST(active_cred_sum AS DOUBLE)) THEN CAST(active_cred_sum AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(active_cred_sum AS DOUBLE)) THEN CAST(active_cred_sum AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(active_cred_sum AS DOUBLE)) THEN CAST(active_cred_sum AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(active_cred_sum AS DOUBLE)) THEN CAST(active_cred_sum AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'active_cred_sum_overdue', 'double', count(*), count(CASE WHEN NOT isnan(CAST(active_cred_sum_overdue AS DOUBLE)) THEN CAST(active_cred_sum_overdue AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(active_cred_sum_overdue AS DOUBLE)) THEN CAST(active_cred_sum_overdue AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(active_cred_sum_overdue AS DOUBLE)) THEN CAST(active_cred_sum_overdue AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(active_cred_sum_overdue AS DOUBLE)) THEN CAST(active_cred_sum_overdue AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'active_cred_max_overdue', 'double', count(*), count(CASE WHEN NOT isnan(CAST(active_cred_max_overdue AS DOUBLE)) THEN CAST(active_cred_max_overdue AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(active_cred_max_overdue AS DOUBLE)) THEN CAST(active_cred_max_overdue AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(active_cred_max_overdue AS DOUBLE)) THEN CAST(active_cred_max_overdue AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(active_cred_max_overdue AS DOUBLE)) THEN CAST(active_cred_max_overdue AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'active_cred_day_overdue', 'double', count(*), count(CASE WHEN NOT isnan(CAST(active_cred_day_overdue AS DOUBLE)) THEN CAST(active_cred_day_overdue AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(active_cred_day_overdue AS DOUBLE)) THEN CAST(active_cred_day_overdue AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(active_cred_day_overdue AS DOUBLE)) THEN CAST(active_cred_day_overdue AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(active_cred_day_overdue AS DOUBLE)) THEN CAST(active_cred_day_overdue AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'first_loan', 'double', count(*), count(CASE WHEN NOT isnan(CAST(first_loan AS DOUBLE)) THEN CAST(first_loan AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(first_loan AS DOUBLE)) THEN CAST(first_loan AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(first_loan AS DOUBLE)) THEN CAST(first_loan AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(first_loan AS DOUBLE)) THEN CAST(first_loan AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'first_days_quant', 'double', count(*), count(CASE WHEN NOT isnan(CAST(first_days_quant AS DOUBLE)) THEN CAST(first_days_quant AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(first_days_quant AS DOUBLE)) THEN CAST(first_days_quant AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(first_days_quant AS DOUBLE)) THEN CAST(first_days_quant AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(first_days_quant AS DOUBLE)) THEN CAST(first_days_quant AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'loan_cost_all', 'double', count(*), count(CASE WHEN NOT isnan(CAST(loan_cost_all AS DOUBLE)) THEN CAST(loan_cost_all AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(loan_cost_all AS DOUBLE)) THEN CAST(loan_cost_all AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(loan_cost_all AS DOUBLE)) THEN CAST(loan_cost_all AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(loan_cost_all AS DOUBLE)) THEN CAST(loan_cost_all AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications
UNION ALL SELECT 'expert', 'double', count(*), count(CASE WHEN NOT isnan(CAST(expert AS DOUBLE)) THEN CAST(expert AS DOUBLE) END), count(DISTINCT CASE WHEN NOT isnan(CAST(expert AS DOUBLE)) THEN CAST(expert AS DOUBLE) END), min(CASE WHEN NOT isnan(CAST(expert AS DOUBLE)) THEN CAST(expert AS DOUBLE) END), max(CASE WHEN NOT isnan(CAST(expert AS DOUBLE)) THEN CAST(expert AS DOUBLE) END), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM applications)
