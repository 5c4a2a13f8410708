-- uses: log_entries
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS entry_no, line_no,
       log_time, level, source, message, details
FROM log_entries WHERE view = 'full'
