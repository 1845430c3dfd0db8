"""Individual audit steps exposed as standalone jobs.

They write no output and compute only what they need. Use them to trace how a finding was derived
or to get a single finding without running the full audit.
"""
