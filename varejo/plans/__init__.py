"""Composite jobs: the nightly load and its sinks, master upserts and merges."""
