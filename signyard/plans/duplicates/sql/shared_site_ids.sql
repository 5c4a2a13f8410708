SELECT site AS billboard_id, count(DISTINCT vendor_id) AS vendor_count,
       count(DISTINCT upload_id) AS uploads, count(*) AS records,
       last(vendor_id ORDER BY uploaded_at, row_id) AS last_vendor_id
FROM (SELECT *, trim(billboard_id, @BLANKS) AS site FROM site_rows)
WHERE site <> ''
GROUP BY site
HAVING vendor_count > 1
