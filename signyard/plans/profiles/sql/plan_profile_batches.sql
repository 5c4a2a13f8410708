SELECT row_id, sheet_id, skipped, if(skipped, NULL, n // 10 + 1) AS batch_num,
       if(skipped, NULL, n % 10 + 1) AS pos
FROM (SELECT *, row_number() OVER (PARTITION BY sheet_id, skipped ORDER BY row_id) - 1 AS n
      FROM (SELECT row_id, sheet_id, (s.billboard_id <> '') IS TRUE AS skipped
            FROM site_inventory i LEFT JOIN profile_store s ON s.billboard_id = i.billboard_id))
