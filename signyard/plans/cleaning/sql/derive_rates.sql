-- uses: standardize_sites
WITH prices AS (
    SELECT row_id, s.upload_id,
           list_transform([minimal_price, base_rate_per_month, card_rate_per_month], lambda t:
               try_cast(regexp_extract(replace(t, ',', ''), '\d+(\.\d+)?') AS DOUBLE)) AS p
    FROM standardize_sites s JOIN site_rows USING (row_id)
), rates AS (
    SELECT *, nullif(median(p[1]) OVER (PARTITION BY upload_id), 0) AS middle,
           coalesce(p[2], p[1], middle, 15000) AS base, coalesce(p[3], base * 1.1::DOUBLE) AS card
    FROM prices
)
SELECT row_id, upload_id, p[1] AS minimal_price, base AS base_rate_per_month,
       CASE WHEN p[2] IS NOT NULL THEN 'own' WHEN p[1] IS NOT NULL THEN 'minimal'
            WHEN middle IS NOT NULL THEN 'median' ELSE 'default' END AS base_source,
       card AS card_rate_per_month, base AS base_rate_per_unit, card AS card_rate_per_unit
FROM rates
