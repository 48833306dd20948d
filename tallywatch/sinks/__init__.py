"""Output tables: the slice report, the outbox, chart data and a separate SQL database."""
