-- uses: assign_categories, code_lighting, enrich_addresses
SELECT row_id, medium || ' in ' || place || ' (' || size || ')' AS title,
       label || ' ' || medium || ' located at ' || place || '. This unit measures ' || size
           || ' and is available at ' || rate || ' per month.' AS description
FROM (SELECT row_id, label,
             replace(upper(a.format_type[1]) || lower(a.format_type[2:]), '_', ' ') AS medium,
             array_to_string(list_transform([location, e.city], lambda t:
                 regexp_replace(trim(coalesce(t, ''), @BLANKS), '[@SPACE]+', ' ', 'g')), ', ')
                 AS place,
             array_to_string(list_transform([width_ft, height_ft], lambda feet:
                 if(abs(feet) >= 1e16, try_cast(feet::TEXT AS HUGEINT) || '.0',
                    coalesce(feet, 0)::TEXT)), 'x') || ' ft' AS size,
             coalesce('₹' || format('{:,}', trunc(base_rate_per_unit)::BIGINT), 'Price on Request')
                 AS rate
      FROM site_inventory
      JOIN assign_categories a USING (row_id)
      JOIN code_lighting USING (row_id)
      JOIN enrich_addresses e USING (row_id))
