WITH steps AS (
    SELECT run_id, line_no, ts,
           if(line LIKE '%Saving Output%', 'Saving Output',
              trim(split_part(said, ':', 1), @BLANKS) || ': '
                  || trim(regexp_extract(said, '(?s):(.*)', 1), @BLANKS)) AS task,
           lead(ts) OVER (PARTITION BY run_id ORDER BY line_no) AS next_ts
    FROM (SELECT DISTINCT *, regexp_extract(line, '(?s)>>> (.*)', 1) AS said FROM log_lines)
    WHERE line LIKE '%Saving Output%' OR (line LIKE '%>>> Step%' AND said NOT LIKE '%|%')
)
SELECT run_id, line_no, task, ts AS start_time,
       coalesce(next_ts, if(exit_code IS NULL, NULL, h.end_time)) AS end_time,
       CASE WHEN next_ts IS NOT NULL THEN 'Completed' WHEN exit_code IS NULL THEN 'Running'
            WHEN exit_code = 0 THEN 'Completed' ELSE 'Failed' END AS status
FROM steps LEFT JOIN run_history h USING (run_id)
