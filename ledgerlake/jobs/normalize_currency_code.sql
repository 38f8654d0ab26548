-- Raw numeric codes of the rate feed in canonical text.
SELECT feed_row, currency_rk,
  COALESCE(CASE WHEN trim(code_iso_num) <> '' THEN CAST(CAST(abs(CAST(trim(code_iso_num) AS DECIMAL(38,10))) AS DECIMAL(38,0)) AS VARCHAR) END, '') AS code_iso_num
FROM md_exchange_rate_d
