"""DataFrame-to-DataFrame operators: retention, probes, quality audits, identity, analytics."""
