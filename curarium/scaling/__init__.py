"""Skew-resistant joins, window operations and graph algorithms for data with hot keys."""
