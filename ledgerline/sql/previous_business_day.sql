-- Feed date of every request: Monday goes back 3 days, any other day 1.
SELECT run_id, as_of,
       CAST(as_of - CASE WHEN isodow(as_of) = 1 THEN 3 ELSE 1 END AS DATE) AS feed_date
FROM report_runs
