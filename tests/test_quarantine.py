"""Records that a job cannot use are written where they can be found again."""

from __future__ import annotations

from tidewater.plans import messages, records, stations

# Messages and nodes made up for the test, some of them broken on purpose.
MESSAGES = [
    ("station.alarm", 0, 1, "b1,power lost,street,2,1.5,2026-03-02 10:00:00,o1"),
    ("station.alarm", 0, 2, "b2,short,line"),
    ("ops.kv", 1, 3, "k1,408"),
]


def test_bad_records_are_written(spark, scratch):
    spark.createDataFrame(MESSAGES, "topic string, partition int, msg_offset long, value string") \
        .write.parquet(f"{scratch}/topic_messages.parquet")
    nodes = [(1, "m1", "n", "R1", "o"), (2, "m2", "n", None, "o")]
    spark.createDataFrame(nodes, "node_id long, sys_moid string, attr_itemname string, attr_region string, attr_org string") \
        .write.parquet(f"{scratch}/station_nodes.parquet")

    def found(name):
        return spark.read.parquet(f"{scratch}/{name}/quarantine")

    keyed = records.alarm_lines_keyed(spark, scratch, out=f"{scratch}/keyed")
    assert [r.key for r in keyed.collect()] == ["o1"]
    lines = messages.station_lines_parse(spark, scratch, out=f"{scratch}/lines")
    assert "topic" not in lines.columns and [r.bid for r in lines.collect()] == ["b1"]
    for name in ("keyed", "lines"):
        assert [tuple(r) for r in found(name).select("topic", "partition", "msg_offset", "value").collect()] == [MESSAGES[1]]
    assert [r.node_id for r in stations.maps_keyed(spark, scratch, out=f"{scratch}/maps").collect()] == [1]
    assert [r.node_id for r in found("maps").collect()] == [2]
    assert records.kv_lines_to_maps(spark, scratch, out=f"{scratch}/kv").columns == ["partition", "msg_offset", "m"]
