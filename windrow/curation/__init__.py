"""Prepare data for consumers: deduplication, date conversion, sorting, upserts and exports."""
