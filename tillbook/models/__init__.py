"""Forecasting, clustering, classification and other fitted models."""
