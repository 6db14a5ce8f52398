"""Fixture for locating the sample corpora by scale factor."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
