SELECT * EXCLUDE (breaks_rule) FROM judged_pairs WHERE breaks_rule
