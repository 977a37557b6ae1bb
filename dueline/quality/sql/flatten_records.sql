SELECT * EXCLUDE (exported_at) FROM {{record_values}}
