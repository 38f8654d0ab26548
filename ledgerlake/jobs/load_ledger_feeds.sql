-- Run-log summary of the ledger load job.
SELECT 'DS.FT_BALANCE_F' AS process_name, 'SUCCESS' AS status, CAST((SELECT count(*) FROM (SELECT DISTINCT on_date, account_rk FROM ft_balance_f WHERE on_date IS NOT NULL AND account_rk IS NOT NULL)) AS BIGINT) AS rows_loaded
UNION ALL SELECT 'DS.FT_POSTING_F', 'SUCCESS', CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ft_posting_f)) AS BIGINT)
UNION ALL SELECT 'DS.MD_ACCOUNT_D', 'SUCCESS', CAST((SELECT count(*) FROM (SELECT DISTINCT data_actual_date, account_rk FROM md_account_d WHERE data_actual_date IS NOT NULL AND account_rk IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'DS.MD_EXCHANGE_RATE_D', 'SUCCESS', CAST((SELECT count(*) FROM (SELECT DISTINCT data_actual_date, currency_rk FROM md_exchange_rate_d WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'DS.MD_LEDGER_ACCOUNT_S', 'SUCCESS', CAST((SELECT count(*) FROM (SELECT DISTINCT ledger_account, start_date FROM md_ledger_account_s WHERE ledger_account IS NOT NULL AND start_date IS NOT NULL)) AS BIGINT)
