"""Schema-independent DataFrame operators: validation, profiling, statistics,
updates and repairs. Each takes column names and rules as arguments."""
