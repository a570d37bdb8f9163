"""Inputs: wire schemas, landed tables and the raw event log."""
