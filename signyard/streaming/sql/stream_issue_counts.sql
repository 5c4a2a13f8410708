-- uses: classify_issues
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
       count(*) FILTER (kind = 'retry') AS retries, count(*) FILTER (kind = 'error') AS errors,
       count(*) FILTER (kind = 'warning') AS warnings, count(DISTINCT run_id) AS runs
FROM classify_issues
JOIN (SELECT DISTINCT run_id, line_no, ts FROM log_lines) USING (run_id, line_no)
GROUP BY 1
