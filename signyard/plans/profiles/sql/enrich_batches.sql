WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY sheet_id ORDER BY row_id) + 9) // 10 AS batch_num
    FROM site_inventory
), judged AS (
    SELECT *, count(*) FILTER (image_urls IS NULL) OVER (PARTITION BY sheet_id, batch_num) AS fails,
           CASE WHEN fails >= 4 THEN 'batch failed'
                WHEN lat IS NULL OR lon IS NULL THEN 'no position' END AS error
    FROM batched
)
SELECT row_id, sheet_id, batch_num, least(fails + 1, 4)::INT AS attempts,
       if(error IS NULL, 'success', 'error') AS status, error,
       if(error IS NULL, location, NULL) AS title
FROM judged
