"""Test suite for tillbook."""
