SELECT sheet_id, count(DISTINCT site) AS sites,
       count(DISTINCT site) FILTER (profile IS NOT NULL) AS profiled,
       count(DISTINCT site) FILTER (l.id IS NOT NULL) AS listed,
       count(DISTINCT site) FILTER (profile IS NOT NULL AND l.id IS NOT NULL)
           AS profiled_and_listed,
       count(DISTINCT site) FILTER (profile IS NOT NULL AND l.id = market_id) AS linked
FROM (SELECT sheet_id, nullif(billboard_id, '') AS site FROM site_inventory)
LEFT JOIN profile_store ON billboard_id = site
LEFT JOIN listings l ON source_iid = site
GROUP BY sheet_id
