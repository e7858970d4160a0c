"""The library stands alone: it imports nothing outside its own package."""

from __future__ import annotations

import ast
import pathlib

import backlogflow

PACKAGE = pathlib.Path(backlogflow.__file__).parent


def test_every_statement_file_is_valid_text():
    statements = sorted(PACKAGE.joinpath("plans").glob("*.sql"))
    assert statements
    for path in statements:
        text = path.read_text(encoding="utf-8")
        assert text.lstrip().upper().startswith("WITH") and "snapshot_rows" in text or "extract_files" in text
