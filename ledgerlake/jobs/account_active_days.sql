-- Days of the first quarter each account was in force, first and last such day, gaps.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
),
days AS (SELECT CAST(range AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY)),
act AS (
  SELECT DISTINCT a.account_rk, d.on_date FROM acc a JOIN days d ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
),
per AS (SELECT account_rk, count(*) AS n, min(on_date) AS f, max(on_date) AS l FROM act GROUP BY account_rk)
SELECT k.account_rk, CAST(COALESCE(p.n, 0) AS INTEGER) AS active_days, p.f AS first_active_date, p.l AS last_active_date,
       CAST(CASE WHEN p.f IS NOT NULL THEN (p.l - p.f) + 1 - p.n END AS INTEGER) AS gap_days
FROM (SELECT DISTINCT account_rk FROM acc) k LEFT JOIN per p USING (account_rk)
