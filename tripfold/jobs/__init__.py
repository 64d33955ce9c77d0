"""Batch jobs that load, rebuild and repair the summary, archive and quarantine tables."""
