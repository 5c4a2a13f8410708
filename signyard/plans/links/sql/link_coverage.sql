SELECT count(*) AS profiles, (SELECT count(*) FROM listings) AS listings,
       count(*) FILTER (m AND o) AS synced, count(*) FILTER (m <> o) AS half_synced,
       count(*) FILTER (NOT m AND NOT o) AS unsynced
FROM (SELECT (market_id <> '') IS TRUE AS m, (organization_id <> '') IS TRUE AS o
      FROM profile_store)
