-- uses: standardize_sites
WITH sides AS (
    SELECT row_id, s.upload_id, s.format_type, side, shelter, fallback,
           try_cast(regexp_extract(if(side = 'w', width_ft, height_ft), @NUMBER, 1) AS DOUBLE) AS n,
           if(isfinite(n), n, NULL) AS own,
           try_cast(if(side = 'w', regexp_extract(dimensions, '(\d+(\.\d+)?)[@SPACE]*[wW]', 1),
                       regexp_extract(dimensions, '(\d+(\.\d+)?)[@SPACE]*[hH]', 1))
                    AS DOUBLE) AS described
    FROM standardize_sites s
    JOIN (SELECT *, unnest(['w', 'h']) AS side, unnest([25, 5]) AS shelter,
                 unnest([20, 10]) AS fallback
          FROM site_rows) USING (row_id)
), filled AS (
    SELECT *, avg(coalesce(own, described)) OVER (PARTITION BY upload_id, format_type, side) AS m,
           coalesce(own, described, if(format_type = 'Bus_Shelter', shelter, NULL), m, fallback)
               AS feet,
           CASE WHEN own IS NOT NULL THEN 'own' WHEN described IS NOT NULL THEN 'text'
                WHEN format_type = 'Bus_Shelter' THEN 'shelter' WHEN m IS NOT NULL THEN 'mean'
                ELSE 'default' END AS source
    FROM sides
)
SELECT row_id, w.upload_id, w.format_type, w.feet AS width_ft, w.source AS width_source,
       h.feet AS height_ft, h.source AS height_source
FROM filled w JOIN filled h USING (row_id)
WHERE w.side = 'w' AND h.side = 'h'
