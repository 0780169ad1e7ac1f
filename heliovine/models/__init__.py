"""Regression, classification and clustering models for reviews and stations."""
