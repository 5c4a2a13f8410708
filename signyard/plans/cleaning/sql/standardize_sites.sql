SELECT upload_id, site AS billboard_id, row_id,
       count(*) OVER (PARTITION BY upload_id, site) AS copies,
       replace(if(format_type = 'Skywalk', 'Gantry', format_type), ' ', '_') AS format_type,
       CASE WHEN light IN ('NON LIT', 'UNLIT') THEN 'Unlit'
            WHEN light = 'BACK LIT' THEN 'Backlit'
            WHEN light = 'FRONT LIT' THEN 'Frontlit'
            WHEN light IN ('LED', 'DIGITAL') THEN 'Digital'
            WHEN light IN ('AMBIENT LIT', 'AMBIENT', 'AMBILIT') THEN 'Ambilit'
            WHEN light = '' THEN ''
            ELSE array_to_string(list_transform(regexp_extract_all(light, '\pL+|\PL+'),
                                                lambda w: upper(w[1]) || lower(w[2:])), '')
       END AS lighting_type
FROM (SELECT *, trim(billboard_id, @BLANKS) AS site, trim(upper(lighting_type), @BLANKS) AS light
      FROM site_rows WHERE billboard_id IS NOT NULL)
QUALIFY row_id = min(row_id) OVER (PARTITION BY upload_id, site)
