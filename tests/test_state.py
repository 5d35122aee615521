"""The stateful session closer equals the batch session summaries."""

import os

from tests.compare import assert_same, spark_pandas
from tidewater.plans import clickstream
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.streaming import jobs
from tidewater.streaming.runner import run_until_idle
from tidewater.streaming.state import close_sessions


def test_close_sessions_equals_batch(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = str(tmp_path)
    inputs = jobs.EndingInputs(spark, tables, folder)
    src = inputs.stream("web_events").withWatermark("event_timestamp", "10 seconds")
    out = close_sessions(src)

    def start():
        return out.writeStream.format("parquet").option("path", f"{folder}/sessions") \
            .option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start()
    run_until_idle(start())
    inputs.end()
    run_until_idle(start())
    got = spark.read.schema(out.schema).parquet(f"{folder}/sessions")
    want = spark_pandas(clickstream.session_summaries(read_table(spark, tables, "web_events")))
    assert_same(got, want)
