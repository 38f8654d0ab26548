-- Balance table after storing the opening repair, with a changed flag.
WITH b AS (
  SELECT *, lag(account_out_sum) OVER (PARTITION BY account_rk ORDER BY effective_date ASC NULLS FIRST, account_out_sum ASC NULLS FIRST, account_in_sum ASC NULLS FIRST) AS prev FROM account_balance
)
SELECT account_rk, effective_date,
  CASE WHEN prev IS NOT NULL AND (account_in_sum IS NULL OR account_in_sum <> prev) THEN prev ELSE account_in_sum END AS account_in_sum,
  account_out_sum,
  COALESCE(prev IS NOT NULL AND (account_in_sum IS NULL OR account_in_sum <> prev), false) AS changed
FROM b
