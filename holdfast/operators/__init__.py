"""DataFrame-to-DataFrame operators. Session inputs must come from `sources.tables.clean_sessions`."""
