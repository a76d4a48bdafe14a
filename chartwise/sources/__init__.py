"""Readers for chart tables and raw deliveries, and writers for answers."""
