"""Sinks for findings, reports and stored tables.

Every sink writes a named dataset inside the caller's folder. A rerun overwrites that dataset using
Spark's save modes and leaves the rest of the folder untouched.
"""
