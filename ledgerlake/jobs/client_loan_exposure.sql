-- Loans of each client at each month-end, with share and rank.
WITH days AS (SELECT unnest([DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31']) AS report_date),
deal AS (
  SELECT * FROM deal_info QUALIFY row_number() OVER (PARTITION BY deal_rk, effective_from_date ORDER BY feed_row DESC) = 1
),
person AS (
  SELECT * FROM client
  QUALIFY row_number() OVER (PARTITION BY client_rk, effective_from_date
    ORDER BY effective_to_date NULLS FIRST, client_name NULLS FIRST, client_type_cd NULLS FIRST) = 1
),
held AS (
  SELECT report_date, client_rk, CAST(CAST(deal_sum AS VARCHAR) AS DECIMAL(23,8)) AS lent
  FROM days JOIN deal ON report_date BETWEEN effective_from_date AND effective_to_date
  QUALIFY row_number() OVER (PARTITION BY report_date, deal_rk ORDER BY effective_from_date DESC) = 1
),
named AS (
  SELECT report_date, client_rk, client_name, client_type_cd
  FROM days JOIN person ON report_date BETWEEN effective_from_date AND effective_to_date
  QUALIFY row_number() OVER (PARTITION BY report_date, client_rk ORDER BY effective_from_date DESC) = 1
),
sums AS (SELECT report_date, client_rk, COUNT(*) AS deals, COALESCE(SUM(lent), 0) AS deal_sum FROM held GROUP BY ALL)
SELECT s.report_date, s.client_rk, n.client_name, n.client_type_cd, s.deals, s.deal_sum,
  CAST(s.deal_sum AS DOUBLE) / NULLIF(CAST(SUM(s.deal_sum) OVER (PARTITION BY s.report_date) AS DOUBLE), 0) AS share,
  rank() OVER (PARTITION BY s.report_date ORDER BY s.deal_sum DESC) AS rank
FROM sums s LEFT JOIN named n ON n.report_date = s.report_date AND n.client_rk = s.client_rk
