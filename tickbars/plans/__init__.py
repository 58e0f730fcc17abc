"""Jobs that compose operators with the store: ingest, bar builds, runs and reports."""
