"""End-to-end plans: the batch load and the named jobs over a folder of tables."""
