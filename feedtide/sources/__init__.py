"""Readers for landing-zone files written by an external collector."""
