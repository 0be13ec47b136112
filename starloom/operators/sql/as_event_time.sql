CASE WHEN regexp_full_match({{}}, ' *\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,9})? *')
          AND NOT starts_with(trim({{}}, ' '), '0000')
     THEN try_strptime(split_part(trim({{}}, ' '), '.', 1), '%Y-%m-%d %H:%M:%S')
          + to_microseconds(CAST(rpad(split_part(trim({{}}, ' '), '.', 2), 6, '0') AS BIGINT)) END
