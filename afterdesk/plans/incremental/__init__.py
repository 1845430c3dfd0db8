"""Incremental jobs that update persisted tables as exports arrive.

Each job processes the exports not yet applied to its ``output_dir``, split into ``batches``
batches, and returns the persisted table. Rerunning after an interruption or a new export resumes
from the last committed batch. Exports are never skipped: an export that can no longer be applied,
or a change of rules, raises an error. The ``merge_*`` methods apply a single batch, for callers
that do their own batching.
"""
