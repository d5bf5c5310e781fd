"""Column expressions for per-row losses, text parsing, deterministic random sampling and model scoring."""
