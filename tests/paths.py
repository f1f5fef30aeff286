"""Where the test tables live: ``TEST_DATA_DIR`` holds sf0.001, sf0.01 and sf0.1 (no default)."""

from __future__ import annotations

import os


def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return folder.rstrip("/")
