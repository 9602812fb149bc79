"""Brute-force, in-memory reference implementations used to verify the library's results."""
