"""Typed table reads, the appendable message log and versioned tables."""
