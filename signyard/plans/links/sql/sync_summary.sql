SELECT count(*) AS total_listings, count(*) FILTER (coalesce(source_iid, '') = '') AS no_source,
       count(billboard_id) AS matched, count(billboard_id) AS updated,
       count(*) FILTER (source_iid <> '' AND billboard_id IS NULL) AS not_found,
       count(DISTINCT billboard_id) AS profiles_touched
FROM listings LEFT JOIN profile_store ON nullif(source_iid, '') = billboard_id
