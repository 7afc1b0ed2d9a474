"""Naive, single-process reference implementations of the jobs, sharing no code with the library."""
