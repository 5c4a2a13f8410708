-- uses: batch_outcomes
WITH batches AS (
    SELECT *, count(*) OVER sheet AS total_batches, sum(sent) OVER sheet AS to_send,
           sum(sent) OVER (sheet ORDER BY batch_num) AS sent_so_far
    FROM batch_outcomes
    WINDOW sheet AS (PARTITION BY sheet_id)
), events AS (
    SELECT sheet_id, batch_num AS place, step, if(step = 2, 'batch', 'progress') AS kind,
           if(step = 2, successes, 0) AS gained, if(step = 2, errors, 0) AS lost, batch_num,
           total_batches, sent_so_far - if(step = 3, 0, sent) AS processed,
           to_send - processed AS remaining, least(100 * batch_num // total_batches, 99) AS percent
    FROM (SELECT *, unnest(if(failed, [1], [1, 2, 3])) AS step FROM batches)
    UNION ALL BY NAME
    SELECT DISTINCT sheet_id, 'complete' AS kind, 0 AS gained, 0 AS lost, 0 AS remaining,
           100 AS percent
    FROM site_inventory
)
SELECT sheet_id, row_number() OVER printed AS seq, kind,
       (sum(gained) OVER printed)::BIGINT AS successes, (sum(lost) OVER printed)::BIGINT AS errors,
       max(batch_num) OVER printed AS batch_num, max(total_batches) OVER printed AS total_batches,
       (max(processed) OVER printed)::BIGINT AS processed, remaining::BIGINT AS remaining,
       percent::INT AS percent
FROM events
WINDOW printed AS (PARTITION BY sheet_id ORDER BY place NULLS LAST, step)
