SELECT status, count(*) AS reports, count(submitted_by) AS with_author FROM report_rows GROUP BY 1
