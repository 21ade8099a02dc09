"""DataFrame operators: validation, enrichment, windowed features, lateness and monitoring."""
