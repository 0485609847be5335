"""Composite jobs: a reconciliation cycle, the catalog cycle, ticket routing and the daily run."""
