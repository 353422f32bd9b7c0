"""Utilities for reading, generating and writing tables."""
