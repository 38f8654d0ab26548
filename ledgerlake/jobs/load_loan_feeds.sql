-- Run-log summary of the loan load job.
SELECT 'RD.DEAL_INFO' AS process_name, 'SUCCESS' AS status, CAST((SELECT count(*) FROM (SELECT DISTINCT deal_rk, effective_from_date FROM deal_info WHERE deal_rk IS NOT NULL AND effective_from_date IS NOT NULL)) AS BIGINT) AS rows_loaded
UNION ALL SELECT 'RD.PRODUCT', 'SUCCESS', CAST((SELECT count(*) FROM (SELECT DISTINCT product_rk, effective_from_date FROM product WHERE product_rk IS NOT NULL AND effective_from_date IS NOT NULL)) AS BIGINT)
