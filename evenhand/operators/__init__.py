"""DataFrame operators that prepare tables, weight and score rows, and audit models by group."""
