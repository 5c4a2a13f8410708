-- uses: running_progress
SELECT run_id, line_no AS last_line_no, successes, errors, batch_num, total_batches, processed,
       remaining, "percent", "percent" = 100 AS completed
FROM running_progress
QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id)
