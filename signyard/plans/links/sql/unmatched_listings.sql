SELECT id, source_iid, organization_id
FROM listings
WHERE source_iid <> '' AND source_iid NOT IN (SELECT billboard_id FROM profile_store)
