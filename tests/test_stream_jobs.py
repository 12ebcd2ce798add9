"""Streaming jobs: unfinished streams are errors, lookups keep the rows they started with."""

import pytest

from record_bridge.model import BRANCH, LEGACY_RECORD
from record_bridge.operators import branch_decoder, init_envelope
from record_bridge.operators.joins import BroadcastLimit
from record_bridge.operators.translators import translator_chain
from record_bridge.streaming.jobs import chained, run_to_end


def test_a_stream_cut_off_by_its_limit_is_an_error(spark, tmp_path):
    rate = spark.readStream.format("rate").load()
    query = rate.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp")).start(str(tmp_path / "out"))
    with pytest.raises(TimeoutError):
        run_to_end(query, timeout=0.1)
    assert not query.isActive


@pytest.mark.parametrize("limit", [BroadcastLimit(), BroadcastLimit(max_rows=0)], ids=["small lookup", "large lookup"])
def test_lookups_stay_as_they_were_at_the_start(spark, tmp_path, limit):
    records, lookup = tmp_path / "records", str(tmp_path / "lookup")

    def write_lookup(name):
        spark.createDataFrame([("1", name, None, None)], BRANCH).write.mode("overwrite").parquet(lookup)

    def write_record():
        spark.createDataFrame([("1", 1)], LEGACY_RECORD).write.mode("append").parquet(str(records))

    write_lookup("old")
    write_record()
    stream = init_envelope(spark.readStream.schema(LEGACY_RECORD).parquet(str(records)))
    chained = translator_chain([branch_decoder(spark.read.schema(BRANCH).parquet(lookup), limit=limit)])(stream)
    query = chained.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp")).start(str(tmp_path / "out"))
    try:
        query.processAllAvailable()
        write_lookup("new")
        write_record()
        query.processAllAvailable()
    finally:
        query.stop()
    got = [r.branch.legalName for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert got == ["old", "old"]
