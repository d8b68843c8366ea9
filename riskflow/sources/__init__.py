"""Sources and sinks: stored tables, raw topic decoding, profiles, JSON export."""
