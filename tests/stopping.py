"""Fault injection helpers that fail jobs after rows are written but before they are committed."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import TypeVar

import pytest

from shelfcast.sources.locations import Location

Result = TypeVar("Result")
INJECTED_FAILURE_MESSAGE = "stopped for the test"


def fail_first_commit_per_table(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Fail the first commit to each table, or the first per table and micro-batch when streaming.

    Return a list that records the table path of each failure as it occurs.
    """
    original_write_text = Location.write_text
    seen_commits = set()
    failed_tables = []

    def write_text_or_fail(location: Location, text: str) -> None:
        table_path, is_version, _ = location.path.partition("/_versions/")
        commit_key = (
            (table_path, *re.findall(r'"batch": \d+', text)) if is_version else None
        )
        if commit_key and commit_key not in seen_commits:
            seen_commits.add(commit_key)
            failed_tables.append(table_path)
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_write_text(location, text)

    monkeypatch.setattr(Location, "write_text", write_text_or_fail)
    return failed_tables


def restart_until_done(job: Callable[[], Result], max_attempts: int = 40) -> Result:
    for _ in range(max_attempts):
        try:
            return job()
        except Exception as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise
    raise AssertionError("the job makes no progress")
