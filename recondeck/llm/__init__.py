"""Preparing web text for language-model training: filtering, deduplication,
scoring, mixing and packing of document tables, as Spark jobs.

Nothing else in the library imports this package."""
