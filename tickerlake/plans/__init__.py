"""Jobs composed from operators: data-foundation loads, the screener, the
sensitivity map, and one entry point per published query."""
