-- Stored ledger chart after loading the feed into an empty target.
SELECT ledger_account, start_date, chapter, chapter_name, section_number, section_name, subsection_name, ledger1_account, ledger1_account_name, ledger_account_name, characteristic, end_date FROM md_ledger_account_s
WHERE ledger_account IS NOT NULL AND start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY feed_row DESC) = 1
