"""Sinks: records shaped for each destination and idempotent writers, checked by round trip."""

import json
import os

import pandas as pd
import pytest
from tidepool.sinks import jdbc


def parsed_lists(rows, col):
    return {r["key"]: [json.loads(x) for x in r[col]] for r in rows}


class RecordingConnection:
    """DB-API stand-in that records executed batches in a file (no database involved)."""

    def __init__(self, path, fail_first=False):
        self.path, self.fail_first = path, fail_first

    def cursor(self):
        return self

    def executemany(self, sql, rows):
        if self.fail_first:
            self.fail_first = False
            raise RuntimeError("made-up transient failure for the test")
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps([sql, rows]) + "\n")

    def commit(self):
        pass

    def rollback(self):
        pass

    def close(self):
        pass


class RecordingConnect:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        import uuid

        return RecordingConnection(os.path.join(self.folder, f"{uuid.uuid4().hex}.jsonl"), fail_first=True)


def test_merge_statement_shape():
    sql = jdbc.merge_statement("t", "t_staging", ["w_end", "rk"], ["w_end", "rk", "item_id", "item_count"])
    assert "ON t.w_end = s.w_end AND t.rk = s.rk" in sql
    assert "UPDATE SET item_id = s.item_id, item_count = s.item_count" in sql
