-- uses: build_listings
WITH winners AS (
    SELECT b.*, (SELECT max(id) FROM listings l WHERE l.source_iid = b.source_iid) AS target
    FROM build_listings b JOIN site_inventory i USING (row_id)
    WHERE exported AND source_iid <> ''
    QUALIFY row_number() OVER (PARTITION BY source_iid ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT coalesce(l.id, 'import-' || row_id) AS id, coalesce(l.source_iid, w.source_iid) AS source_iid,
       CASE WHEN row_id IS NULL THEN 'kept' WHEN l.id IS NULL THEN 'inserted' ELSE 'updated' END
           AS action,
       if(l.id IS NULL, w.organization_id, l.organization_id) AS organization_id,
       coalesce(created_at, TIMESTAMPTZ '2025-08-01 00:00:00+00') AS created_at, row_id,
       category_id, title, base_rate_per_unit
FROM listings l FULL JOIN winners w ON l.id = w.target
