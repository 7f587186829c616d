"""Reusable DataFrame transformations that take column names as arguments and handle key skew."""
