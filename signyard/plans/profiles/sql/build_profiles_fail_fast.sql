WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY sheet_id ORDER BY row_id) + 24) // 25 AS batch_num
    FROM site_inventory
), stops AS (
    SELECT sheet_id, min(batch_num) AS failed_batch
    FROM (SELECT sheet_id, batch_num FROM batched WHERE image_urls IS NULL
          GROUP BY ALL HAVING count(*) >= 4)
    GROUP BY sheet_id
), judged AS (
    SELECT *, lat + lon IS NOT NULL AND coalesce(batch_num < failed_batch, true) AS won,
           billboard_id NOT IN (SELECT billboard_id FROM profile_store) AS is_new
    FROM batched LEFT JOIN stops USING (sheet_id)
)
SELECT sheet_id, max(batch_num) AS total_batches,
       coalesce(failed_batch - 1, total_batches) AS completed_batches, failed_batch,
       count(*) FILTER (won) AS successes, count(DISTINCT billboard_id) FILTER (won) AS stored_ids,
       count(DISTINCT billboard_id) FILTER (won AND is_new) AS new_ids,
       if(failed_batch IS NULL, 'Completed', 'Failed') AS status
FROM judged
GROUP BY sheet_id, failed_batch
