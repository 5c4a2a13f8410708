-- uses: winning_answers
SELECT billboard_id, action, doc AS profile, if(json_valid(doc), doc, '{}') ->> '$.title' AS title,
       if(action = 'kept', computed_at, TIMESTAMPTZ '2025-08-01 00:00:00+00') AS computed_at,
       market_id, organization_id, synced_at
FROM (SELECT *, CASE WHEN w.billboard_id IS NULL THEN 'kept'
                     WHEN s.billboard_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
             if(w.billboard_id IS NULL, s.profile, w.profile) AS doc
      FROM profile_store s FULL JOIN winning_answers w USING (billboard_id))
