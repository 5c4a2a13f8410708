-- uses: upload_series, clean_inventory
WITH marked AS (
    SELECT *, (lag(version) OVER w = version - 1
               AND abs(lag(base_rate_per_month) OVER w - base_rate_per_month) <= 1e-7) IS NOT TRUE
              AS opens
    FROM clean_inventory JOIN upload_series USING (upload_id)
    WINDOW w AS (PARTITION BY vendor_id, file_name, billboard_id ORDER BY version)
)
SELECT first(upload_id ORDER BY version) AS first_upload_id, billboard_id, vendor_id, file_name,
       first(base_rate_per_month ORDER BY version) AS base_rate_per_month,
       min(uploaded_at) AS valid_from, last(replaced_at ORDER BY version) AS valid_to,
       count(*) AS uploads
FROM (SELECT *, count(*) FILTER (opens)
                OVER (PARTITION BY vendor_id, file_name, billboard_id ORDER BY version) AS period
      FROM marked)
GROUP BY vendor_id, file_name, billboard_id, period
