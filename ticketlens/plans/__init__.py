"""The jobs: analytics, marts, quality suites, ingestion, refinement, lifecycle, datasets, trends, risk."""
