SELECT f.run_id, count(t.run_id) AS batches_started,
       count(*) FILTER (t.state_name = 'Completed') AS batches_completed,
       (100 * batches_completed // nullif(batches_started, 0))::INT AS "percent",
       (f.state_name IN ('Running', 'Pending', 'Scheduled')) IS TRUE AS is_running,
       (f.state_name = 'Paused') IS TRUE AS is_paused,
       (f.state_name = 'Completed') IS TRUE AS is_completed,
       (f.state_name IN ('Failed', 'Crashed', 'Cancelled')) IS TRUE AS is_failed,
       is_running OR is_paused AS is_active
FROM run_history f
LEFT JOIN run_history t ON t.parent_run_id = f.run_id AND starts_with(t.name, 'process_batch_task')
WHERE f.parent_run_id IS NULL
GROUP BY f.run_id, f.state_name
