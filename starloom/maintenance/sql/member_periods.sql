SELECT * EXCLUDE (event_timestamp, state), row_number() OVER in_order AS version, event_timestamp AS valid_from,
       lead(event_timestamp) OVER in_order AS valid_to
FROM (SELECT * FROM instants
      QUALIFY lag(state) OVER (PARTITION BY {{}} ORDER BY event_timestamp) IS DISTINCT FROM state)
WINDOW in_order AS (PARTITION BY {{}} ORDER BY event_timestamp)
