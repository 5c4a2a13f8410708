-- uses: upsert_profiles
SELECT billboard_id, title, coalesce(received_at, computed_at) AS computed_at, market_id,
       organization_id, synced_at
FROM upsert_profiles LEFT JOIN winning_answers USING (billboard_id)
