-- Posting legs of the quarter whose account has no version in force on the day.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
),
p AS (SELECT DISTINCT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'),
legs AS (
  SELECT oper_date AS on_date, debet_account_rk AS account_rk FROM p
  UNION ALL
  SELECT oper_date, credit_account_rk FROM p
)
SELECT l.on_date, l.account_rk, count(*) AS legs,
       EXISTS (SELECT 1 FROM acc k WHERE k.account_rk = l.account_rk) AS known_account
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.account_rk = l.account_rk
                    AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
GROUP BY l.on_date, l.account_rk
