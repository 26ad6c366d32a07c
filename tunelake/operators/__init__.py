"""Relational jobs: keyed loads, silver cleansing, gold stars, reports, enrichment."""
