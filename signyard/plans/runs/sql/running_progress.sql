WITH kinds AS (
    SELECT DISTINCT run_id, line_no,
           CASE WHEN contains(line, 'PROGRESS >>>') THEN 'progress'
                WHEN contains(line, 'BATCH >>>') THEN 'batch'
                WHEN contains(line, 'PIPELINE_COMPLETE >>>') THEN 'complete' END AS kind,
           if(kind = 'batch', line, '') AS b, if(kind = 'progress', line, '') AS p
    FROM log_lines
), counters AS (
    SELECT run_id, line_no, kind, bool_or(kind = 'complete') OVER w AS done,
           sum(try_cast(regexp_extract(b, 'success: (\d+)', 1) AS BIGINT)) OVER w AS won,
           sum(try_cast(regexp_extract(b, 'errors: (\d+)', 1) AS BIGINT)) OVER w AS lost,
           last_value(try_cast(regexp_extract(p, 'Batch (\d+)/(\d+)', 1) AS BIGINT) IGNORE NULLS)
               OVER w AS batch_num,
           last_value(try_cast(regexp_extract(p, 'Batch (\d+)/(\d+)', 2) AS BIGINT) IGNORE NULLS)
               OVER w AS total_batches,
           last_value(try_cast(regexp_extract(p, 'processed: (\d+)', 1) AS BIGINT) IGNORE NULLS)
               OVER w AS processed,
           last_value(try_cast(regexp_extract(p, 'remaining: (\d+)', 1) AS BIGINT) IGNORE NULLS)
               OVER w AS to_do
    FROM kinds WHERE kind IS NOT NULL
    WINDOW w AS (PARTITION BY run_id ORDER BY line_no)
)
SELECT run_id, line_no, kind, coalesce(won, 0)::BIGINT AS successes,
       coalesce(lost, 0)::BIGINT AS errors, batch_num, total_batches, processed,
       if(done, 0, to_do) AS remaining,
       CASE WHEN done THEN 100
            WHEN total_batches > 0 THEN least(99, 100 * batch_num::HUGEINT // total_batches)
            ELSE 0 END::INT AS "percent"
FROM counters
