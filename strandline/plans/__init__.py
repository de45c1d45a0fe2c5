"""Cleaning specs, end-to-end jobs and the named queries built from the operators."""
