WITH spellings AS (
    SELECT brand_ds, count(*) AS row_count, count(DISTINCT service_id) AS services
    FROM {{dated_snapshots}} JOIN run ON snapshot_day BETWEEN start_day AND end_day
    WHERE daily AND billing_type = 'POSTPAID' AND service_type = 'BROADBAND'
      AND brand_ds NOT IN (SELECT brand_ds FROM brands)
    GROUP BY brand_ds
),
candidates AS (
    SELECT s.brand_ds, b.brand_ds AS likely_brand,
           levenshtein(upper(trim(s.brand_ds, ' ')), upper(trim(b.brand_ds, ' ')))::INTEGER AS edits
    FROM spellings s, brands b
    WHERE edits <= 2 AND 2 * edits < length(b.brand_ds)
)
SELECT * FROM spellings LEFT JOIN candidates USING (brand_ds)
QUALIFY row_number() OVER (PARTITION BY brand_ds ORDER BY edits, likely_brand) = 1
