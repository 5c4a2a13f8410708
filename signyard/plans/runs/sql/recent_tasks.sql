SELECT parent_run_id,
       (row_number() OVER (PARTITION BY parent_run_id
                           ORDER BY start_time DESC NULLS LAST, run_id))::INT AS recency,
       run_id, name, state_name, start_time, (state_name = 'Completed') IS TRUE AS is_completed
FROM run_history
WHERE parent_run_id IS NOT NULL
QUALIFY recency <= 10
