-- uses: upload_series, clean_inventory
WITH newer AS (
    SELECT u.upload_id AS sent, previous_upload_id, c.*
    FROM upload_series u JOIN clean_inventory c ON c.upload_id = u.upload_id WHERE version > 1
), older AS (
    SELECT u.upload_id AS sent, previous_upload_id, c.*
    FROM upload_series u JOIN clean_inventory c ON c.upload_id = u.previous_upload_id
)
SELECT sent AS upload_id, billboard_id, previous_upload_id,
       CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       list_filter([
           if(abs(o.lat - n.lat) > 1e-7, 'lat', NULL),
           if(abs(o.lon - n.lon) > 1e-7, 'lon', NULL),
           if(o.format_type IS DISTINCT FROM n.format_type, 'format_type', NULL),
           if(o.lighting_type IS DISTINCT FROM n.lighting_type, 'lighting_type', NULL),
           if(abs(o.base_rate_per_month - n.base_rate_per_month) > 1e-7,
              'base_rate_per_month', NULL)
       ], lambda f: f IS NOT NULL AND o.row_id + n.row_id IS NOT NULL) AS changed_fields,
       o.base_rate_per_month AS old_rate, n.base_rate_per_month AS new_rate
FROM newer n FULL JOIN older o USING (sent, previous_upload_id, billboard_id)
WHERE change <> 'changed' OR len(changed_fields) > 0
