"""Readers for transaction tables, export lines and stored models."""
