-- uses: clean_inventory
SELECT row_id, upload_id, format_type, base_rate_per_month,
       median(base_rate_per_month) FILTER (base_rate_per_month > 0) OVER w AS format_median,
       if(base_rate_per_month > format_median, 'high', 'low') AS flag
FROM clean_inventory
WINDOW w AS (PARTITION BY format_type)
QUALIFY count(*) FILTER (base_rate_per_month > 0) OVER w >= 20
    AND (base_rate_per_month > 20 * format_median OR base_rate_per_month * 20 < format_median)
