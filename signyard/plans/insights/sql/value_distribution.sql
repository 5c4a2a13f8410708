SELECT sheet_id, column_name, value, count(*) AS sites,
       row_number() OVER (PARTITION BY sheet_id, column_name ORDER BY count(*) DESC, value)
           AS value_rank
FROM (SELECT sheet_id, unnest(['format_type', 'lighting_type']) AS column_name,
             unnest([format_type, lighting_type]) AS value
      FROM site_inventory)
WHERE value IS NOT NULL
GROUP BY sheet_id, column_name, value
