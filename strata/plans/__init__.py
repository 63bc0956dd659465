"""The literacy pipeline: Silver and Gold tables, audits, diagnostics, reports,
profiles, models, event analytics and the full refresh."""
