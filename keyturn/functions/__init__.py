"""Scalar column expressions for use in both batch and streaming queries."""
