-- uses: classify_issues
SELECT kind,
       regexp_replace(regexp_replace(line, '^([0-9:.]{12} \|[^\n]*? - )?(\[[0-9:]{8}\] )?', ''),
                      '[0-9]+', '#', 'g') AS pattern,
       count(*) AS occurrences, count(DISTINCT run_id) AS runs, min(ts) AS first_seen,
       max(ts) AS last_seen
FROM classify_issues
JOIN (SELECT DISTINCT run_id, line_no, ts FROM log_lines) USING (run_id, line_no)
GROUP BY ALL
