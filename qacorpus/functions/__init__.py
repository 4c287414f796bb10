"""Column expressions: store keys, UTC time buckets, text features, JSON rules, chat requests."""
