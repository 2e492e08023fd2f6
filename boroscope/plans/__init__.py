"""Batch jobs that turn raw feeds into stored result tables."""
