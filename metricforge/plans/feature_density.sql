-- Gaussian kernel density of four applicant measures per decision on a shared 100-point grid.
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
vals AS (SELECT * FROM (SELECT 'age' AS feature, expert, age AS v FROM c
  UNION ALL SELECT 'month_income' AS feature, expert, month_income AS v FROM c
  UNION ALL SELECT 'active_cred_day_overdue' AS feature, expert, active_cred_day_overdue AS v FROM c
  UNION ALL SELECT 'first_days_quant' AS feature, expert, first_days_quant AS v FROM c) WHERE v IS NOT NULL),
rng AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM vals GROUP BY feature),
st AS (SELECT feature, expert, count(v) AS n, stddev_samp(v) AS s FROM vals GROUP BY feature, expert),
par AS (SELECT st.*, rng.lo, rng.hi, CASE WHEN n >= 2 AND s > 0 THEN s * pow(n, -0.2) END AS h FROM st JOIN rng USING (feature)),
grid AS (SELECT *, unnest(range(100)) AS point FROM par),
g2 AS (SELECT *, CASE WHEN point = 99 THEN hi ELSE point * ((hi - lo) / 99) + lo END AS x FROM grid),
k AS (SELECT g2.feature, g2.expert, g2.point, sum(exp(-0.5 * ((g2.x - vals.v) / g2.h) * ((g2.x - vals.v) / g2.h))) AS ks
      FROM g2 JOIN vals ON vals.feature = g2.feature AND vals.expert = g2.expert WHERE g2.h IS NOT NULL GROUP BY g2.feature, g2.expert, g2.point)
SELECT g2.feature, g2.expert, CAST(g2.point AS INTEGER) AS point, g2.x,
       CASE WHEN g2.h IS NOT NULL THEN coalesce(k.ks, 0) / (g2.n * g2.h * sqrt(2 * pi())) END AS density
FROM g2 LEFT JOIN k USING (feature, expert, point)
