-- uses: sync_profile_links
SELECT billboard_id, market_id, s.organization_id,
       coalesce(max(created_at), s.synced_at) AS synced_at, count(id) AS matches
FROM sync_profile_links s LEFT JOIN listings ON nullif(source_iid, '') = billboard_id
GROUP BY billboard_id, market_id, s.organization_id, s.synced_at
