"""Analytical plans over curated orders and cleansed customers."""
