"""Reusable relational operators: ranking within groups, joins, runs, graphs."""
