-- uses: neighbouring_sites
WITH RECURSIVE reached(row_id, origin) AS (
    SELECT row_id, row_id FROM site_inventory
    UNION
    SELECT row_id_b, origin FROM reached JOIN neighbouring_sites ON row_id_a = row_id
    WHERE origin < row_id_b
)
SELECT row_id, cluster_id, count(*) OVER w AS cluster_size,
       count(DISTINCT sheet_id) OVER w AS sheets,
       arg_min(row_id, (base_rate_per_month, row_id)) FILTER (base_rate_per_month > 0) OVER w
           AS cheapest_row_id
FROM (SELECT row_id, min(origin) AS cluster_id FROM reached GROUP BY row_id)
JOIN site_inventory USING (row_id)
WINDOW w AS (PARTITION BY cluster_id)
