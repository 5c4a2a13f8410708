SELECT billboard_id, profile, computed_at, coalesce(max(l.id), s.market_id) AS market_id,
       coalesce(arg_max(l.organization_id, l.id) FILTER (l.organization_id <> ''),
                s.organization_id) AS organization_id,
       if(count(l.id) > 0, TIMESTAMPTZ '2025-08-01 00:00:00+00', s.synced_at) AS synced_at,
       count(l.id) > 0 AS updated
FROM profile_store s LEFT JOIN listings l ON nullif(source_iid, '') = billboard_id
GROUP BY billboard_id, profile, computed_at, s.market_id, s.organization_id, s.synced_at
