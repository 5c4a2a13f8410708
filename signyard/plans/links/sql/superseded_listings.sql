SELECT id, source_iid, organization_id, max(id) OVER site AS current_market_id,
       (nullif(organization_id, '')
        <> last_value(nullif(organization_id, '') IGNORE NULLS) OVER site) IS TRUE
           AS other_organization
FROM listings
WHERE source_iid <> ''
WINDOW site AS (PARTITION BY source_iid ORDER BY id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY id <> current_market_id
