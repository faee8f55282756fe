"""Column expressions and small building blocks shared by the operators:
parsing helpers, busy-key time buckets and distributed global ranking."""
