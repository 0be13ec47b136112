WITH spellings AS (
    SELECT field, spelling, count(DISTINCT ip_address) AS addresses,
           regexp_replace(lower(strip_accents(spelling)), '[^\p{L}\p{Nd}]', '', 'g') AS folded
    FROM dim_location UNPIVOT (spelling FOR field IN (country, city))
    GROUP BY field, spelling)
SELECT field, spelling, addresses,
       first_value(spelling) OVER (PARTITION BY field, folded ORDER BY addresses DESC, spelling) AS suggested
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY field, folded) > 1
