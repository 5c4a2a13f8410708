-- uses: standardize_sites
SELECT row_id, if(faces <> 0, faces, 1) AS quantity,
       coalesce(plays, if(digital, 10, 0)) AS frequency_per_minute, digital
FROM (SELECT row_id,
             try_cast(trunc(try_cast(regexp_extract(quantity, @NUMBER, 1) AS DOUBLE)) AS BIGINT)
                 AS faces,
             try_cast(trunc(try_cast(regexp_extract(frequency_per_minute, @NUMBER, 1) AS DOUBLE))
                      AS BIGINT) AS plays,
             (s.format_type = 'Digital_OOH' OR s.lighting_type = 'Digital') IS TRUE AS digital
      FROM standardize_sites s JOIN site_rows USING (row_id))
