-- Balance rows whose opening differs from the previous row's closing.
WITH b AS (
  SELECT account_rk, effective_date, account_in_sum, lag(account_out_sum) OVER (PARTITION BY account_rk ORDER BY effective_date ASC NULLS FIRST, account_out_sum ASC NULLS FIRST, account_in_sum ASC NULLS FIRST) AS prev_out_sum FROM account_balance
)
SELECT * FROM b WHERE prev_out_sum IS NOT NULL AND (account_in_sum IS NULL OR account_in_sum <> prev_out_sum)
