"""Fault injection helpers that simulate a crash at a chosen write and list a job's leftover scratch data."""

from contextlib import contextmanager
from unittest import mock

import pytest

from clickmill.sources import storage


@contextmanager
def stop_before_publishing(target: str):
    """Inject a failure before output is renamed to a path containing ``target``, and assert that the block raises."""
    original_move = storage._move

    def move_or_fail(spark, source, path):
        if target in path:
            raise InterruptedError("stopped by the test")
        original_move(spark, source, path)

    with mock.patch.object(storage, "_move", move_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def list_scratch_entries(spark) -> set[str]:
    """Return the names of all existing scratch tables and checkpoints."""
    directories = (
        f"{storage._checkpoint_root(spark)}/clickmill-scratch",
        spark.sparkContext.getCheckpointDir(),
    )
    return {
        name
        for directory in directories
        for name in storage.list_names(spark, directory)
    }
