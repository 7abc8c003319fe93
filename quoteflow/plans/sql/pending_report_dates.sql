-- Quote dates without a usable stored draft.
SELECT DISTINCT snapshot_date AS report_date FROM spot_quotes
WHERE snapshot_date NOT IN (
    SELECT report_date FROM report_drafts WHERE regexp_matches(narrative, '\S'))
