"""What Python workers keep between tasks."""

from __future__ import annotations

import time

from lanewise.llm import words


def test_idle_workers_free_their_tables(monkeypatch):
    monkeypatch.setattr(words, "IDLE_SECONDS", 0.5)
    first = words.per_worker("table", "a", list)
    assert words.per_worker("table", "a", list) is first
    deadline = time.monotonic() + 10
    while words._kept and time.monotonic() < deadline:
        time.sleep(0.1)
    assert words.per_worker("table", "a", list) is not first
