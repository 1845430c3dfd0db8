"""Fault injection for failing a job during a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from afterdesk.sinks.stored import SUCCESS_MARKER_OPTION, AppendTable


@contextmanager
def stopped_at(table: str, batch: int = 2) -> Iterator[None]:
    """Inject a failure midway through write number ``batch`` to ``table``; expect the job to raise."""
    original_append = AppendTable.append
    batch_ids = []

    def failing_append(self, batch_id, df):
        if self.folder.path.removesuffix("/changes").endswith(table):
            batch_ids.append(batch_id)
            if len(batch_ids) == batch:
                writer_without_marker = df.write.option(SUCCESS_MARKER_OPTION, False)
                writer_without_marker.parquet((self.folder / f"batch-{batch_id}").path)
                raise RuntimeError("stopped on purpose")
        return original_append(self, batch_id, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(AppendTable, "append", failing_append)
        yield
