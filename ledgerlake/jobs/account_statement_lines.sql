-- Every leg of every distinct posting with account currency and rouble amount.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
),
rate AS (
  SELECT * EXCLUDE (feed_row) FROM md_exchange_rate_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY feed_row DESC) = 1
),
p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f),
legs AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT oper_date, debet_account_rk AS account_rk, 'D' AS side, CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8)) AS amount FROM p
    UNION ALL
    SELECT oper_date, credit_account_rk, 'C', CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8)) FROM p)
),
ccy AS (
  SELECT l.*, a.currency_rk FROM legs l LEFT JOIN acc a
    ON a.account_rk = l.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY l.rid ORDER BY a.data_actual_date DESC, a.currency_rk DESC NULLS LAST) = 1
),
rt AS (
  SELECT c.*, CAST(CAST(r.reduced_cource AS VARCHAR) AS DECIMAL(14,8)) AS rate FROM ccy c LEFT JOIN rate r
    ON r.currency_rk = c.currency_rk AND c.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY c.rid ORDER BY r.data_actual_date DESC, r.reduced_cource DESC NULLS LAST) = 1
)
SELECT oper_date, account_rk, side, amount, currency_rk,
       CAST(ROUND(amount * COALESCE(rate, 1), 8) AS DECIMAL(23,8)) AS amount_rub
FROM rt
