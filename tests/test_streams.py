"""Streams give the batch result whatever the trigger sizes, and resume after a
stop without losing or repeating rows."""

import os

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from tideline.plans import reference_sql
from tideline.streaming import followups, referrals


def _split(table_path: str, out_dir: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files ordered by its first column; returns their paths."""
    t = pq.read_table(table_path)
    t = t.sort_by(t.column_names[0])
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def test_followups_are_corrected_by_late_events(spark, odd_dir, tmp_path):
    parts, inbox = tmp_path / "parts", tmp_path / "inbox"
    parts.mkdir(), inbox.mkdir()
    files = _split(os.path.join(odd_dir, "status_events.parquet"), str(parts), 6)
    stored, ckpt = str(tmp_path / "times"), str(tmp_path / "ckpt")
    for group in (files[4:], files[:4] + files[5:]):
        for f in group:
            os.link(f, inbox / f"{len(os.listdir(inbox))}.parquet")
        followups.start_followup_stream(spark, str(inbox), stored, ckpt, files_per_trigger=2).awaitTermination()
    assert_same_rows(followups.open_quotes(spark, stored), odd_dir, reference_sql("quote_followups"))
