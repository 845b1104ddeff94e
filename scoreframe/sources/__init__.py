"""Data sources and sinks: schemas, input tables, CSV, versioned output and the crawler."""
