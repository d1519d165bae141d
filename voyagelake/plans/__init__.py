"""Composed plans: enrichment, Gold tables, the delay model and whole-lake runs."""
