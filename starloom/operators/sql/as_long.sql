CASE WHEN regexp_full_match({{}}, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
          AND TRY_CAST({{}} AS DECIMAL(38, 18)) % 1 = 0
     THEN TRY_CAST(TRY_CAST({{}} AS DECIMAL(38, 18)) AS BIGINT) END
