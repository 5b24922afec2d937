"""Batch jobs that compose sources, operators and sinks, parameterized by storage location."""
