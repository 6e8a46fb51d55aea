"""DataFrame operators: profiles and features, scoring, tuning, page and document extraction, ranking."""
