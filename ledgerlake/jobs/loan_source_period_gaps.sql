-- Start dates found in one loan source but not the other.
WITH d AS (SELECT effective_from_date, count(*) AS n FROM deal_info GROUP BY 1),
h AS (SELECT effective_from_date, count(*) AS n FROM loan_holiday GROUP BY 1)
SELECT COALESCE(d.effective_from_date, h.effective_from_date) AS effective_from_date,
  CASE WHEN h.n IS NULL THEN 'deal_info' ELSE 'loan_holiday' END AS present_in,
  COALESCE(d.n, 0) AS deal_rows, COALESCE(h.n, 0) AS holiday_rows
FROM d FULL OUTER JOIN h ON d.effective_from_date = h.effective_from_date
WHERE d.n IS NULL OR h.n IS NULL
