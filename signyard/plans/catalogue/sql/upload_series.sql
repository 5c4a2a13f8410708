-- Every upload with its place in its series and its neighbours there.
SELECT *, row_number() OVER w AS version, lag(upload_id) OVER w AS previous_upload_id,
       lead(uploaded_at) OVER w AS replaced_at
FROM (SELECT upload_id, vendor_id, file_name, uploaded_at FROM site_rows
      QUALIFY row_id = min(row_id) OVER (PARTITION BY upload_id))
WINDOW w AS (PARTITION BY vendor_id, file_name ORDER BY uploaded_at, upload_id)
