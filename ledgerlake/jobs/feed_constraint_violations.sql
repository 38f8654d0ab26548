-- Rows of each ledger feed breaking its table's not-null, length and key rules.
SELECT 'ft_balance_f' AS table_name, 'not_null' AS rule, 'on_date' AS column_name, CAST(count(*) FILTER (WHERE on_date IS NULL) AS BIGINT) AS violations FROM ft_balance_f
UNION ALL
SELECT 'ft_balance_f' AS table_name, 'not_null' AS rule, 'account_rk' AS column_name, CAST(count(*) FILTER (WHERE account_rk IS NULL) AS BIGINT) AS violations FROM ft_balance_f
UNION ALL
SELECT 'ft_balance_f', 'primary_key', 'on_date, account_rk', CAST((SELECT count(*) FROM ft_balance_f) - (SELECT count(*) FROM (SELECT DISTINCT on_date, account_rk FROM ft_balance_f)) AS BIGINT)
UNION ALL
SELECT 'ft_posting_f' AS table_name, 'not_null' AS rule, 'oper_date' AS column_name, CAST(count(*) FILTER (WHERE oper_date IS NULL) AS BIGINT) AS violations FROM ft_posting_f
UNION ALL
SELECT 'ft_posting_f' AS table_name, 'not_null' AS rule, 'credit_account_rk' AS column_name, CAST(count(*) FILTER (WHERE credit_account_rk IS NULL) AS BIGINT) AS violations FROM ft_posting_f
UNION ALL
SELECT 'ft_posting_f' AS table_name, 'not_null' AS rule, 'debet_account_rk' AS column_name, CAST(count(*) FILTER (WHERE debet_account_rk IS NULL) AS BIGINT) AS violations FROM ft_posting_f
UNION ALL
SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'data_actual_date' AS column_name, CAST(count(*) FILTER (WHERE data_actual_date IS NULL) AS BIGINT) AS violations FROM md_account_d
UNION ALL
SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'data_actual_end_date' AS column_name, CAST(count(*) FILTER (WHERE data_actual_end_date IS NULL) AS BIGINT) AS violations FROM md_account_d
UNION ALL
SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'account_rk' AS column_name, CAST(count(*) FILTER (WHERE account_rk IS NULL) AS BIGINT) AS violations FROM md_account_d
UNION ALL
SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'account_number' AS column_name, CAST(count(*) FILTER (WHERE account_number IS NULL) AS BIGINT) AS violations FROM md_account_d
UNION ALL
SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'char_type' AS column_name, CAST(count(*) FILTER (WHERE char_type IS NULL) AS BIGINT) AS violations FROM md_account_d
UNION ALL
SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'currency_rk' AS column_name, CAST(count(*) FILTER (WHERE currency_rk IS NULL) AS BIGINT) AS violations FROM md_account_d
UNION ALL
SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'currency_code' AS column_name, CAST(count(*) FILTER (WHERE currency_code IS NULL) AS BIGINT) AS violations FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'max_length', 'account_number', CAST(count(*) FILTER (WHERE length(account_number) > 20) AS BIGINT) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'max_length', 'char_type', CAST(count(*) FILTER (WHERE length(char_type) > 1) AS BIGINT) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'max_length', 'currency_code', CAST(count(*) FILTER (WHERE length(currency_code) > 3) AS BIGINT) FROM md_account_d
UNION ALL
SELECT 'md_account_d', 'primary_key', 'data_actual_date, account_rk', CAST((SELECT count(*) FROM md_account_d) - (SELECT count(*) FROM (SELECT DISTINCT data_actual_date, account_rk FROM md_account_d)) AS BIGINT)
UNION ALL
SELECT 'md_exchange_rate_d' AS table_name, 'not_null' AS rule, 'data_actual_date' AS column_name, CAST(count(*) FILTER (WHERE data_actual_date IS NULL) AS BIGINT) AS violations FROM md_exchange_rate_d
UNION ALL
SELECT 'md_exchange_rate_d' AS table_name, 'not_null' AS rule, 'currency_rk' AS column_name, CAST(count(*) FILTER (WHERE currency_rk IS NULL) AS BIGINT) AS violations FROM md_exchange_rate_d
UNION ALL
SELECT 'md_exchange_rate_d', 'max_length', 'code_iso_num', CAST(count(*) FILTER (WHERE length(code_iso_num) > 3) AS BIGINT) FROM md_exchange_rate_d
UNION ALL
SELECT 'md_exchange_rate_d', 'primary_key', 'data_actual_date, currency_rk', CAST((SELECT count(*) FROM md_exchange_rate_d) - (SELECT count(*) FROM (SELECT DISTINCT data_actual_date, currency_rk FROM md_exchange_rate_d)) AS BIGINT)
UNION ALL
SELECT 'md_ledger_account_s' AS table_name, 'not_null' AS rule, 'ledger_account' AS column_name, CAST(count(*) FILTER (WHERE ledger_account IS NULL) AS BIGINT) AS violations FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s' AS table_name, 'not_null' AS rule, 'start_date' AS column_name, CAST(count(*) FILTER (WHERE start_date IS NULL) AS BIGINT) AS violations FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'max_length', 'chapter', CAST(count(*) FILTER (WHERE length(chapter) > 1) AS BIGINT) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'max_length', 'chapter_name', CAST(count(*) FILTER (WHERE length(chapter_name) > 16) AS BIGINT) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'max_length', 'section_name', CAST(count(*) FILTER (WHERE length(section_name) > 22) AS BIGINT) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'max_length', 'subsection_name', CAST(count(*) FILTER (WHERE length(subsection_name) > 21) AS BIGINT) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'max_length', 'ledger1_account_name', CAST(count(*) FILTER (WHERE length(ledger1_account_name) > 47) AS BIGINT) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'max_length', 'ledger_account_name', CAST(count(*) FILTER (WHERE length(ledger_account_name) > 153) AS BIGINT) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'max_length', 'characteristic', CAST(count(*) FILTER (WHERE length(characteristic) > 1) AS BIGINT) FROM md_ledger_account_s
UNION ALL
SELECT 'md_ledger_account_s', 'primary_key', 'ledger_account, start_date', CAST((SELECT count(*) FROM md_ledger_account_s) - (SELECT count(*) FROM (SELECT DISTINCT ledger_account, start_date FROM md_ledger_account_s)) AS BIGINT)
