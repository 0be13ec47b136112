CASE WHEN regexp_full_match({{}}, '(?i)[[:space:]]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)[[:space:]]*')
     THEN TRY_CAST(regexp_replace({{}}, '[[:space:]]', '', 'g') AS DOUBLE) END
