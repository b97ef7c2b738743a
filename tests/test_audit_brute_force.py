"""Audit lines over whole alert tables equal a plain-Python rendering of each payload."""

import json
import os

import pyarrow.parquet as pq
import pytest

from trafficlens.plans import queries as q


def _render(data: bytes):
    fields = ["country", "path", "object_name", "timestamp"]
    try:
        doc = json.loads(data.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        values = ["?"] * 4
    else:
        if not isinstance(doc, dict):
            return None
        values = [str(doc[f]) if f in doc else "?" for f in fields]
    line = "Forbidden request from country={} path={} object_name={} at {}".format(*values)
    return line.rstrip()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_lines_match_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(folder, "alert_messages.parquet")).to_pylist()
    expected = {}
    for row in table:
        line = _render(bytes(row["data"]))
        if line is not None:
            expected[row["message_id"]] = line
    got = {r.message_id: r.line for r in q.audit_lines(spark, folder).collect()}
    assert got == expected
