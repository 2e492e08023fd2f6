"""Analyses that combine several feeds."""
