SELECT billboard_id, market_id, current_market_id,
       CASE WHEN l.id IS NULL THEN 'listing_gone'
            WHEN nullif(l.source_iid, '') IS DISTINCT FROM billboard_id THEN 'other_site'
            ELSE 'superseded' END AS problem
FROM (SELECT *, (SELECT max(id) FROM listings WHERE nullif(source_iid, '') = billboard_id)
                AS current_market_id
      FROM profile_store)
LEFT JOIN listings l ON l.id = market_id
WHERE market_id <> '' AND market_id IS DISTINCT FROM current_market_id
