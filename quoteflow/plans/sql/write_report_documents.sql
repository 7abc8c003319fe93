-- Newest usable draft per date as its published Markdown document.
SELECT report_date, generated_at,
       '# A股市场日报 (' || strftime(report_date, '%Y-%m-%d') || ')' || chr(10) || chr(10) || narrative AS document
FROM report_drafts
WHERE regexp_matches(narrative, '\S')
QUALIFY row_number() OVER (PARTITION BY report_date
    ORDER BY generated_at DESC, model ASC, narrative ASC) = 1
