-- Stored balance table after loading the feed into an empty target.
SELECT on_date, account_rk, currency_rk, balance_out FROM ft_balance_f
WHERE on_date IS NOT NULL AND account_rk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY feed_row DESC) = 1
