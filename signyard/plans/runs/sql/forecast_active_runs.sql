-- uses: running_progress
WITH readings AS (
    SELECT run_id, line_no, ts, batch_num, total_batches,
           greatest(batch_num - if(contains(line, 'status: completed'), 0, 1), 0) AS finished
    FROM running_progress JOIN log_lines USING (run_id, line_no)
    WHERE kind = 'progress' AND regexp_matches(line, 'Batch \d+/\d+')
), spans AS (
    SELECT run_id, min_by(finished, line_no) AS first_count, min_by(ts, line_no) AS first_seen,
           max(finished) AS finished_batches,
           first(ts ORDER BY finished DESC, line_no) AS finished_at,
           max_by(batch_num, line_no) AS batch_num, max_by(ts, line_no) AS last_seen,
           max_by(total_batches, line_no) AS total_batches
    FROM readings
    GROUP BY run_id
)
SELECT run_id, state_name, batch_num, finished_batches, total_batches, last_seen,
       finished_batches > first_count AND finished_at > first_seen AS measured,
       if(measured, (epoch_us(finished_at) - epoch_us(first_seen)) / 1e6
                    / nullif(finished_batches - first_count, 0), 10) AS seconds_per_batch,
       seconds_per_batch * greatest(total_batches - finished_batches, 0) AS seconds_left
FROM spans JOIN run_history USING (run_id)
WHERE parent_run_id IS NULL AND state_name IN ('Running', 'Pending', 'Scheduled', 'Paused')
