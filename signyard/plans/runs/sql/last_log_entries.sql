-- uses: log_entries
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC))::INT AS recency,
       line_no, log_time, level, source, message, details
FROM log_entries WHERE view = 'quiet'
QUALIFY recency <= 50
