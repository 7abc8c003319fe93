-- Every stored draft as a dated Markdown document.
SELECT report_date, generated_at,
       '# A股市场日报 (' || strftime(report_date, '%Y-%m-%d') || ')' || chr(10) || chr(10) || narrative AS document
FROM report_drafts
