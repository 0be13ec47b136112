"""Warehouse repairs and derived tables."""
