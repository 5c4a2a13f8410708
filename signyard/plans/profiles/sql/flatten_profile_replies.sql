-- uses: judged_replies
SELECT sheet_id, batch_num, attempt, pos, r ->> '$.billboard_id' AS billboard_id,
       r ->> '$.status' AS status, r ->> '$.error' AS error, r ->> '$.profile' AS profile,
       r ->> '$.profile.title' AS title
FROM (SELECT *, unnest(results::JSON[]) AS r, generate_subscripts(results::JSON[], 1) AS pos
      FROM judged_replies WHERE usable)
