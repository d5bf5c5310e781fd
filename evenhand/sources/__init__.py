"""Sources and sinks: the warehouse tables, delimited text, generated data and versioned outputs."""
