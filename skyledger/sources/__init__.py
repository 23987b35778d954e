"""Readers for landed input data, and table storage."""
