"""Fixtures for the streaming tests."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.streaming import runner


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a job and fails it between a micro-batch's write and its checkpoint commit.

    This is the worst-case failure point, because Spark replays the already written batch on restart.
    """

    def run_until_failure(job, failing_stage=None):
        def inject_failure(event, stage, batch):
            if failing_stage in (None, stage):
                raise OSError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(runner, "report", inject_failure)
            job()

    return run_until_failure
