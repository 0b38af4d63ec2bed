"""Synthetic data, pure-Python reference implementations of the operators, and test helpers."""
