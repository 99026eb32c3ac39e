"""Readers for the raw invoice-line files and the product catalogue."""
