"""Readers for raw prices, news and ticks, and the datasets and exports that jobs write."""
