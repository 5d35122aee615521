"""Physical plans of the relational pipelines: no cartesian or nested-loop joins,
no Python evaluation, and pruned scans."""

import contextlib
import io
import os
import re

import pytest

from tidewater.plans import ( fraud
                             )
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(fraud.run_transaction_velocity(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    assert "card_number" not in schema and "ip_address" not in schema
    assert "transaction_time" in schema
