-- Repeated keys of the rebuilt balance-turnover mart.
WITH m AS (WITH r AS (
  SELECT row_number() OVER () AS rid, * FROM (SELECT account_rk, effective_date, COALESCE(lag(account_out_sum) OVER (PARTITION BY account_rk ORDER BY effective_date ASC NULLS FIRST, account_out_sum ASC NULLS FIRST, account_in_sum ASC NULLS FIRST), account_in_sum) AS account_in_sum, account_out_sum FROM account_balance)
),
ra AS (
  SELECT r.*, a.department_rk, a.currency_cd FROM r JOIN account a
    ON a.account_rk = r.account_rk AND r.effective_date BETWEEN a.effective_from_date AND a.effective_to_date
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY a.effective_from_date DESC, a.department_rk DESC NULLS LAST, a.currency_cd DESC NULLS LAST) = 1
),
rc AS (
  SELECT ra.*, d.currency_name FROM ra LEFT JOIN dict_currency d
    ON d.currency_cd = ra.currency_cd AND ra.effective_date BETWEEN d.effective_from_date AND d.effective_to_date
  QUALIFY row_number() OVER (PARTITION BY ra.rid ORDER BY d.effective_from_date DESC NULLS LAST, d.currency_name DESC NULLS LAST) = 1
)
SELECT account_rk, COALESCE(currency_name, '-1') AS currency_name, department_rk, effective_date, account_in_sum, account_out_sum
FROM rc WHERE department_rk IS NOT NULL)
SELECT account_rk, effective_date, count(*) AS row_count FROM m GROUP BY ALL HAVING count(*) > 1
