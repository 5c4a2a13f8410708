SELECT billboard_id, profile IS NOT NULL AS has_profile,
       coalesce(s.organization_id, 'Not Set') AS organization_id,
       coalesce(s.market_id, 'Not Set') AS market_id,
       (s.organization_id || s.market_id) IS NOT NULL AS synced,
       if(synced, s.synced_at, NULL) AS synced_at
FROM profile_store s
