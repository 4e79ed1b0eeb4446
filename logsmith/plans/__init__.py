"""Query plans: filters, reports, alerts, search, listing, export, ingest."""
