"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (``sf0.01``, ``odd``, ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from cellscope.session import local_session

    scratch = tempfile.mkdtemp(prefix="cellscope-test-")
    os.environ.setdefault("CELLSCOPE_DRIVER_MEMORY", "6g")
    s = local_session("cellscope-tests", cores="*", shuffle_partitions=8, checkpoint_dir=scratch)
    yield s
    s.stop()
