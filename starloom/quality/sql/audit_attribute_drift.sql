WITH stored_locations AS (FROM dim_location),
stored_pages AS (FROM dim_content),
staged_locations AS (SELECT ip AS ip_address, country, city FROM staging_raw_events),
staged_pages AS (FROM staging_raw_events),
stored AS ({{attribute_values stored}}),
compared AS (
    SELECT *, NOT EXISTS (FROM stored s
                          WHERE s.natural_key = staged.natural_key AND s.attribute = staged.attribute
                            AND s.value IS NOT DISTINCT FROM staged.value) AS differs
    FROM ({{attribute_values staged}}) AS staged SEMI JOIN stored USING (dimension, natural_key))
SELECT dimension, natural_key, attribute, count(*) AS staged_rows, count(*) FILTER (differs) AS differing_rows,
       count(DISTINCT [value]) FILTER (differs) AS new_values
FROM compared
GROUP BY ALL
HAVING bool_or(differs)
