"""Audits of past runs, based on the load manifest and the call log."""
