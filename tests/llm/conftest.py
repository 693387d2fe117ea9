"""Vocabulary files for the tests of corpus preparation."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
