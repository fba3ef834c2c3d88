"""DataFrame-to-DataFrame operators: pulls, merge, staging, history, analytics, checks."""
