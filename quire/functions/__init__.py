"""Column expressions and the small per-row helpers run inside Arrow batches."""
