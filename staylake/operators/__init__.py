"""Reusable DataFrame operators: latest row per key, trends, rankings, type-2 history."""
