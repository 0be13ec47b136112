{{staged_load}} {{utc_facts}} UNION ALL SELECT * EXCLUDE (batch) FROM new_facts
