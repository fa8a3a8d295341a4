"""Rule semantics on hand-built rule tables and events (all values made up for the tests)."""

from __future__ import annotations

from tidewater.operators import alarms as ops

RULE_COLS = ("id string, aggregate_occur_count int, alarm_content_expression string, alarm_rule_level int, "
             "alarm_rule_name string, occur_count int, alarm_rule_status int")


def _tables(spark, rules, relations, idents, conds):
    return (spark.createDataFrame(rules, RULE_COLS),
            spark.createDataFrame(relations, "alarm_rule_id string, target_type string"),
            spark.createDataFrame(idents, "id string, alarm_rule_id string, identification_field string, expression string"),
            spark.createDataFrame(conds, "id string, alarm_rule_id string, condition_field string, expression string, "
                                         "comparison string, and_or int"))


def _events(spark, rows):
    return spark.createDataFrame(rows, "partition int, msg_offset bigint, bid string, reason string, scene string, "
                                       "severity int, metric double, org_id string")


def test_and_binds_tighter_than_or(spark):
    # metric > 150 OR metric < 20 AND severity < 3
    rules, rel, ids, conds = _tables(
        spark,
        [("r1", 1, "c", 1, "n", 1, 1)],
        [("r1", "x")],
        [("i1", "r1", "reason", "hot")],
        [("c1", "r1", "metric", "150", ">", None), ("c2", "r1", "metric", "20", "<", 0),
         ("c3", "r1", "severity", "3", "<", 1)])
    active = ops.active_rules(rules, rel, ids, conds)
    prog = ops.rule_programs(active, ids, conds)
    ev = _events(spark, [
        (0, 1, "b", "hot", "s", 5, 200.0, "o"),   # first group
        (0, 2, "b", "hot", "s", 1, 10.0, "o"),    # second group
        (0, 3, "b", "hot", "s", 5, 10.0, "o"),    # a left fold would accept this one
        (0, 4, "b", "cold", "s", 1, 10.0, "o"),   # identification fails
        (0, 5, "b", "hot", "s", None, None, "o"),  # nulls make conditions false
    ])
    got = sorted(r.msg_offset for r in ops.match_rules(ev, prog).collect())
    assert got == [1, 2]


def test_inactive_rules_and_relations(spark):
    rules, rel, ids, conds = _tables(
        spark,
        [("on", 1, "c", 1, "n", 1, 1), ("off", 1, "c", 1, "n", 1, 0), ("nul", 1, "c", 1, "n", 1, None),
         ("nocond", 1, "c", 1, "n", 1, 1), ("norel", 1, "c", 1, "n", 1, 1)],
        [("on", "a"), ("on", "a"), ("off", "a"), ("nul", "a"), ("nocond", "a"), ("ghost", "a")],
        [("i1", "on", "reason", "x"), ("i2", "off", "reason", "x"), ("i3", "nul", "reason", "x"),
         ("i4", "nocond", "reason", "x"), ("i5", "norel", "reason", "x")],
        [("c1", "on", "scene", "it's", "=", None), ("c2", "off", "scene", "a", "=", None),
         ("c3", "nul", "scene", "a", "=", None), ("c5", "norel", "scene", "a", "=", None)])
    active = ops.active_rules(rules, rel, ids, conds).collect()
    assert [(r.alarm_rule_id, r.n_identifications, r.n_conditions) for r in active] == [("on", 1, 1)]
    prog = ops.rule_programs(ops.active_rules(rules, rel, ids, conds), ids, conds)
    # A literal with a quote compares as plain text.
    ev = _events(spark, [(0, 1, "b", "x", "it's", 1, 1.0, "o"), (0, 2, "b", "x", "its", 1, 1.0, "o")])
    assert [r.msg_offset for r in ops.match_rules(ev, prog).collect()] == [1]


def test_like_numeric_and_text_order(spark):
    rules, rel, ids, conds = _tables(
        spark,
        [("r", 1, "c", 2, "n", 1, 1)],
        [("r", "a")],
        [("i", "r", "org_id", "o")],
        [("c1", "r", "scene", "ind%", "like", None), ("c2", "r", "severity", "2", ">=", 1),
         ("c3", "r", "reason", "b", "<", 0), ("c4", "r", "metric", "abc", "=", 1)])
    prog = ops.rule_programs(ops.active_rules(rules, rel, ids, conds), ids, conds)
    ev = _events(spark, [
        (0, 1, "b", "z", "indoor", 10, 1.0, "o"),   # like and 10 >= 2 numerically
        (0, 2, "b", "z", "outdoor", 10, 1.0, "o"),  # like fails, reason 'z' < 'b' fails
        (0, 3, "b", "B", "outdoor", 1, 1.0, "o"),   # 'B' < 'b' in binary order, but unreadable literal
    ])
    assert [r.msg_offset for r in ops.match_rules(ev, prog).collect()] == [1]


def test_alarm_ids_are_stable_per_batch(spark):
    rules, rel, ids, conds = _tables(
        spark, [("r", 1, "c", 3, "t", 1, 1)], [("r", "a")], [("i", "r", "reason", "x")],
        [("c", "r", "metric", "0", ">", None)])
    active = ops.active_rules(rules, rel, ids, conds)
    prog = ops.rule_programs(active, ids, conds)
    ev = _events(spark, [(0, 1, "b", "x", "s", 1, 5.0, "o"), (0, 2, "b", "x", "s", 1, 6.0, "o")])
    m = ops.match_rules(ev, prog)
    a = ops.raise_alarms(m, active, "7").collect()
    b = ops.raise_alarms(m, active, "7").collect()
    assert len(a) == 1 and a[0].occur_count == 2 and a[0].alarm_level == "3" and a[0].id == b[0].id
    assert ops.raise_alarms(m, active, "8").first().id != a[0].id


def test_engine_quarantines_and_writes_nothing_without_matches(spark, tables_dir, scratch):
    import os

    from tidewater.plans.alarms import station_alarm_engine
    # made-up rule that no stored event can satisfy
    rules, rel, ids, conds = _tables(
        spark, [("r", 1, "c", 1, "n", 1, 1)], [("r", "a")], [("i", "r", "reason", "no such reason")],
        [("c", "r", "metric", "0", ">", None)])
    tables = {"alarm_rules": rules, "alarm_rule_relations": rel,
              "alarm_rule_identifications": ids, "alarm_rule_conditions": conds}
    out = f"{scratch}/engine"
    sunk = []
    alarms = station_alarm_engine(spark, tables_dir, run_id="t", rules=tables, out=out, alarm_sink=sunk.append)
    assert alarms.count() == 0 and not sunk
    assert not os.path.exists(f"{out}/alarms")
    assert spark.read.parquet(f"{out}/quarantine").count() > 0
