SELECT raw_id, raw_sentiment, amount AS raw_amount, id, sentiment, unit_value FROM ({{cleaned_records raw_events}})
