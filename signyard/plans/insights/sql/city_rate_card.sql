-- uses: enrich_addresses, assign_categories
SELECT CASE grouping(town, format_key) WHEN 0 THEN 'format' WHEN 1 THEN 'city' ELSE 'all' END
           AS level,
       town AS city, format_key, count(*) AS sites,
       coalesce(sum(if(quantity >= 1, quantity, 1)), 0)::BIGINT AS faces, count(rate) AS priced,
       min(rate) AS min_rate, median(rate) AS median_rate, avg(rate) AS mean_rate,
       max(rate) AS max_rate
FROM (SELECT lower(trim(coalesce(e.city, ''), @BLANKS)) AS town, format_key, quantity,
             if(base_rate_per_month > 0, base_rate_per_month, NULL) AS rate
      FROM site_inventory
      JOIN enrich_addresses e USING (row_id)
      JOIN assign_categories USING (row_id))
GROUP BY ROLLUP (town, format_key)
