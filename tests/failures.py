"""Fault injection helpers for tests."""

from __future__ import annotations

from crashmart.sources.store import Change


def inject_write_failure(monkeypatch, table: str) -> None:
    """Patch Transaction.write to raise OSError right after writing the given table's files."""
    original_write = Change.write

    def write_then_fail(transaction, name, *args):
        original_write(transaction, name, *args)
        if name == table:
            raise OSError("made-up failure")

    monkeypatch.setattr(Change, "write", write_then_fail)
