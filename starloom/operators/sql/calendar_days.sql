WITH spine(d) AS (FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY))
{{described_days spine}}
