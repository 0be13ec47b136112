coalesce(sum(unit_value) FILTER (unit_name = '{{}}' AND isfinite(unit_value)), 0)
