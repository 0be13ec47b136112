SELECT '{{}}' AS table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal,
       replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') AS data_type,
       ordinal = 1 AND '{{}}' <> 'staging_raw_events' AS required, filled_rows
FROM (SELECT *, row_number() OVER () AS ordinal FROM (DESCRIBE SELECT * FROM {{}}))
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {{}}) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
     USING (column_name)
