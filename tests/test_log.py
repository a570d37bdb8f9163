"""Validation, decoding, dead letters and encoding of raw log records.

Every record below is made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import json

from cartwheel.operators import validate
from cartwheel.sources import schemas


def feed_of(spark, records):
    rows = [(topic, 0, i, None, None if v is None else v.encode("utf-8"), None)
            for i, (topic, v) in enumerate(records)]
    return spark.createDataFrame(rows, schemas.FEED)


def wire(row: dict, fields) -> dict:
    return {n: row[n] for n, _ in fields}


def test_only_one_whole_json_value_is_parsed(spark):
    # Made-up records: text after the first value, or brackets that would close an enclosing array.
    bad = ['{} xyz', '{}{}', '{},{}', '{}] x', '{},1] x', '', '  ', '{"a": 1']
    good = ['{}', ' {"a": [1, 2]} ', 'null', '[]', '7', '"text"']
    df = spark.createDataFrame([(bytearray(t.encode()), t in good) for t in bad + good], "value binary, want boolean")
    for r in validate.parse(df).selectExpr("value_text", "doc IS NOT NULL AS got", "want").collect():
        assert r.got == r.want, r


def test_rejects_are_picked_after_the_checks(spark):
    """A filter on the result must not repeat the JSON lookups for every code that uses them."""
    checked = validate.with_errors(validate.parse(feed_of(spark, [("purchases", "{}")])))
    plan = checked.where("NOT is_valid").select("errors")._jdf.queryExecution().optimizedPlan()
    conditions = [line for line in plan.toString().splitlines() if line.lstrip(" +-:").startswith("Filter")]
    assert conditions and not any("variant" in line for line in conditions)
