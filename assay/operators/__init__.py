"""DataFrame-to-DataFrame operators: metrics, checks, profiles, history, anomalies, state, records, entities."""
