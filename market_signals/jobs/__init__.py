"""Scheduled batch jobs. Each takes paths, writes its outputs and returns a report."""
