SELECT row_id,
       CASE WHEN t LIKE '%digital%' THEN 'Digital'
            WHEN t LIKE '%back%' OR t = 'bl' THEN 'BL'
            WHEN t LIKE '%front%' OR t = 'fl' THEN 'FL'
            WHEN t LIKE '%ambient%' OR t LIKE '%ambilit%' THEN 'Ambilit'
            ELSE 'NL' END AS code,
       CASE code WHEN 'Digital' THEN 'Digital' WHEN 'BL' THEN 'Backlit' WHEN 'FL' THEN 'Frontlit'
            WHEN 'Ambilit' THEN 'Ambient-lit' ELSE 'Non-lit' END AS label
FROM (SELECT row_id, lower(trim(lighting_type, @BLANKS)) AS t FROM site_inventory)
