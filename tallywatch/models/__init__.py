"""Models that complement the reports and alerts. Spark aggregates the events, so models stay small."""
