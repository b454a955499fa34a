"""Read input tables and write intermediate tables, results and models to shared storage."""
