"""End-to-end jobs (input and output locations in, results out) and the
named queries that run them over a folder of tables."""
