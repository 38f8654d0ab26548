-- How the rows of each keyed feed break its declared key.
SELECT 'ft_balance_f' AS table_name,
    CAST((SELECT count(*) FROM (SELECT on_date, account_rk FROM ft_balance_f GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
    CAST((SELECT count(*) FROM ft_balance_f) - (SELECT count(*) FROM (SELECT DISTINCT on_date, account_rk FROM ft_balance_f)) AS BIGINT) AS surplus_rows,
    CAST((SELECT count(*) FROM ft_balance_f WHERE on_date IS NULL OR account_rk IS NULL) AS BIGINT) AS null_key_rows
UNION ALL
SELECT 'md_account_d' AS table_name,
    CAST((SELECT count(*) FROM (SELECT data_actual_date, account_rk FROM md_account_d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
    CAST((SELECT count(*) FROM md_account_d) - (SELECT count(*) FROM (SELECT DISTINCT data_actual_date, account_rk FROM md_account_d)) AS BIGINT) AS surplus_rows,
    CAST((SELECT count(*) FROM md_account_d WHERE data_actual_date IS NULL OR account_rk IS NULL) AS BIGINT) AS null_key_rows
UNION ALL
SELECT 'md_exchange_rate_d' AS table_name,
    CAST((SELECT count(*) FROM (SELECT data_actual_date, currency_rk FROM md_exchange_rate_d GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
    CAST((SELECT count(*) FROM md_exchange_rate_d) - (SELECT count(*) FROM (SELECT DISTINCT data_actual_date, currency_rk FROM md_exchange_rate_d)) AS BIGINT) AS surplus_rows,
    CAST((SELECT count(*) FROM md_exchange_rate_d WHERE data_actual_date IS NULL OR currency_rk IS NULL) AS BIGINT) AS null_key_rows
UNION ALL
SELECT 'md_ledger_account_s' AS table_name,
    CAST((SELECT count(*) FROM (SELECT ledger_account, start_date FROM md_ledger_account_s GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
    CAST((SELECT count(*) FROM md_ledger_account_s) - (SELECT count(*) FROM (SELECT DISTINCT ledger_account, start_date FROM md_ledger_account_s)) AS BIGINT) AS surplus_rows,
    CAST((SELECT count(*) FROM md_ledger_account_s WHERE ledger_account IS NULL OR start_date IS NULL) AS BIGINT) AS null_key_rows
UNION ALL
SELECT 'deal_info' AS table_name,
    CAST((SELECT count(*) FROM (SELECT deal_rk, effective_from_date FROM deal_info GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
    CAST((SELECT count(*) FROM deal_info) - (SELECT count(*) FROM (SELECT DISTINCT deal_rk, effective_from_date FROM deal_info)) AS BIGINT) AS surplus_rows,
    CAST((SELECT count(*) FROM deal_info WHERE deal_rk IS NULL OR effective_from_date IS NULL) AS BIGINT) AS null_key_rows
UNION ALL
SELECT 'product' AS table_name,
    CAST((SELECT count(*) FROM (SELECT product_rk, effective_from_date FROM product GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
    CAST((SELECT count(*) FROM product) - (SELECT count(*) FROM (SELECT DISTINCT product_rk, effective_from_date FROM product)) AS BIGINT) AS surplus_rows,
    CAST((SELECT count(*) FROM product WHERE product_rk IS NULL OR effective_from_date IS NULL) AS BIGINT) AS null_key_rows
