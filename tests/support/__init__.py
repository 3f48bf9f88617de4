"""Test data, reference implementations of the jobs, and result comparison helpers."""
