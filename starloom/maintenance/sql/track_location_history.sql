WITH cleaned AS ({{cleaned_records raw_events}}),
instants AS (
    SELECT DISTINCT ON (ip, event_timestamp) ip AS ip_address, event_timestamp, country, city, row(country, city) AS state
    FROM ({{timed_rows cleaned}})
    WHERE ip IS NOT NULL AND event_timestamp IS NOT NULL
    ORDER BY country, city)
SELECT ip_address, version, country, city, valid_from, valid_to FROM ({{member_periods ip_address}})
