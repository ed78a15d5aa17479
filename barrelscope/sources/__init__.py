"""Table schemas, ingest of delivered data, payload parsing and sinks."""
