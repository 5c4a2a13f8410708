SELECT row_id, if(usable, y, NULL) AS lat, if(usable, x, NULL) AS lon,
       if(split, 'split', 'combined') AS source
FROM (SELECT row_id, latitude IS NOT NULL AND longitude IS NOT NULL AS split,
             if(split, latitude, string_split(coordinates, ',')[2]) AS y_text,
             if(split, longitude, string_split(coordinates, ',')[1]) AS x_text,
             try_cast(regexp_extract(y_text, @NUMBER, 1) AS DOUBLE) AS y_read,
             try_cast(regexp_extract(x_text, @NUMBER, 1) AS DOUBLE) AS x_read,
             if(isfinite(y_read), y_read, NULL) AS y, if(isfinite(x_read), x_read, NULL) AS x,
             split OR (x + y IS NOT NULL AND trim(coordinates, @BLANKS) <> '0,0') AS usable
      FROM site_rows)
