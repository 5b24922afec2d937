"""Shared test helpers and test data."""
