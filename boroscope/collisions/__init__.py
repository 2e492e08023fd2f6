"""Collision analytics: severity, rates, contributing factors and hotspots."""
