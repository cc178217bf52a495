"""Decoding message values: accepted shapes, defaults and reject reasons."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import envelopes
from trackflow.functions.decode import decode_values

# Values made up for the test, covering each acceptance rule.
CASES = [
    ('{"id":1,"lat":116.25,"lon":39.5,"speed":31,"protocol":"H02","fuel":60,"metaData":null}', None,
     (1, 116.25, 39.5, 31, "H02", 60)),
    ('{"id":1}', None, (1, 0.0, 0.0, 0, None, 0)),
    ('{"id":1,"x":2}', None, (1, 0.0, 0.0, 0, None, 0)),
    ("{}", None, (0, 0.0, 0.0, 0, None, 0)),
    (' {\r\n  "protocol" : " h02",\n  "id" : 2 }\n', None, (2, 0.0, 0.0, 0, " h02", 0)),
    ('{"id":1,"lat":31,"lon":1e2}', None, (1, 31.0, 100.0, 0, None, 0)),
    ('{"id":1,"speed":null,"protocol":null}', None, (1, 0.0, 0.0, 0, None, 0)),
    ('{"id":1,"speed":"20"}', "bad_type", None),
    ('{"id":1,"speed":20.7}', "bad_type", None),
    ('{"id":1.0}', "bad_type", None),
    ('{"id":3000000000}', "bad_type", None),
    ('{"id":1,"protocol":5}', "bad_type", None),
    ('{"id":1,"lat":"31.2"}', "bad_type", None),
    ('{"id":1,"metaData":{"a":1}}', "bad_type", None),
    ('{"id":1,"metaData":"x"}', "bad_type", None),
    ('{"id":', "not_json", None),
    ('{"id":1} trailing', "not_json", None),
    ("[1]", "not_object", None),
    ("[1] 2", "not_json", None),
    ('"H02" x', "not_json", None),
    ("null", "not_object", None),
    ('"H02"', "not_object", None),
    ("7", "not_object", None),
    (None, "null_value", None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(v, "H02", 0, i, i) for i, (v, _, _) in enumerate(CASES)]
    out = decode_values(envelopes(spark, rows)).orderBy("offset").collect()
    return out


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decode_case(decoded, i):
    value, reason, fields = CASES[i]
    row = decoded[i]
    assert row["reject_reason"] == reason, value
    if fields is not None:
        assert (row["id"], row["lat"], row["lon"], row["speed"], row["protocol"], row["fuel"]) == fields


def test_string_metadata_is_kept(spark):
    # Made-up metadata map.
    env = envelopes(spark, [('{"id":4,"metaData":{"a":"x","b":null}}', "X9", 1, 7, 0)])
    row = decode_values(env).first()
    assert row["reject_reason"] is None
    assert row["metaData"] == {"a": "x", "b": None}


def test_lenient_speed_reads_text_and_decimals(spark):
    env = envelopes(
        spark,
        [('{"id":1,"speed":"20"}', "H02", 0, 0, 0), ('{"id":1,"speed":20.7}', "H02", 0, 1, 0),
         ('{"id":1,"speed":"fast"}', "H02", 0, 2, 0), ('{"id":1,"speed":1e12}', "H02", 0, 3, 0)],
    )
    rows = decode_values(env, lenient_speed=True).orderBy("offset").select("speed", "reject_reason").collect()
    assert [(r["speed"], r["reject_reason"]) for r in rows[:2]] == [(20, None), (20, None)]
    assert rows[2]["reject_reason"] == "bad_type" and rows[3]["reject_reason"] == "bad_type"


def test_rejects_keep_position(spark):
    from trackflow.functions.decode import rejected_records

    env = envelopes(spark, [("[5]", "M16", 2, 41, 0), ('{"id":1}', "M16", 2, 42, 0)])
    rej = rejected_records(decode_values(env)).collect()
    assert [(r["topic"], r["partition"], r["offset"], r["reason"]) for r in rej] == [("M16", 2, 41, "not_object")]
    assert rej[0]["value"] == b"[5]"
    assert decode_values(env).filter(F.col("reject_reason").isNull()).count() == 1
