-- uses: standardize_sites, resolve_coordinates
SELECT * FROM (
    SELECT r.row_id, r.upload_id, s.billboard_id,
           CASE WHEN r.billboard_id IS NULL THEN 'no_id'
                WHEN s.row_id <> r.row_id THEN 'duplicate'
                WHEN lower(trim(coalesce(image_urls, ''), @BLANKS))
                     IN ('', 'nan', 'null', 'none', '[]') THEN 'no_image'
                WHEN lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) THEN 'no_coordinates'
           END AS reason,
           nullif(s.row_id, r.row_id) AS first_row_id
    FROM site_rows r
    JOIN resolve_coordinates c ON c.row_id = r.row_id
    LEFT JOIN standardize_sites s
        ON s.upload_id = r.upload_id AND s.billboard_id = trim(r.billboard_id, @BLANKS)
) WHERE reason IS NOT NULL
