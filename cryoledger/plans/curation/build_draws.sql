SELECT * EXCLUDE (entered_at) FROM {{entered_draws}}
