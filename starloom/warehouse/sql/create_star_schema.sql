WITH dim_time AS ({{calendar_days}})
{{filled_columns staging_raw_events}}
UNION ALL {{filled_columns dim_time}}
UNION ALL {{filled_columns dim_user}}
UNION ALL {{filled_columns dim_location}}
UNION ALL {{filled_columns dim_banner}}
UNION ALL {{filled_columns dim_content}}
UNION ALL {{filled_columns fact_events}}
