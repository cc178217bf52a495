"""Only whole, standard JSON values count as readings or traces. The broken texts are made up for the tests."""

from __future__ import annotations

import pytest

from helpers import envelopes
from trackflow.functions.decode import decode_values

BROKEN = ["{'id':5}", '{"lat":NaN}', '{"id":5}}', '{"id":1} {"id":2}', '{"id":1}\n}']
TRAILING = ['{"id":5},{"id":6}', '{"id":5} x}', '{"id":5},0] }', '{"id":5}] }', '{"id":5},0],{"a":1}', '{"id":5},"end":0}']


def test_readings_with_broken_json_are_rejected(spark):
    fine = ['{"id":5}', '{"id":5,"metaData":{"a":"}{"}}', '{"id":5,"metaData":{"a":"b"} }']
    rows = [(v, "H02", 0, i, i) for i, v in enumerate([*BROKEN, '{"lat":"NaN"}', '{"lat":"Infinity"}', *fine])]
    got = [r.reject_reason for r in decode_values(envelopes(spark, rows)).orderBy("offset").collect()]
    assert got[: len(BROKEN)] == ["not_json"] * len(BROKEN)
    assert all(got[len(BROKEN) : -3]) and got[-3:] == [None] * 3


def test_no_text_may_follow_a_reading(spark):
    fine = ['{"metaData":{"a":"]"},"id":5}', '{"x":[{"y":[1]}],"id":5}', '{"x":{},"id":4,"id":5}']
    rows = [(v, "H02", 0, i, i) for i, v in enumerate([*TRAILING, *fine])]
    got = [(r.reject_reason, r.id) for r in decode_values(envelopes(spark, rows)).orderBy("offset").collect()]
    assert [reason for reason, _ in got[: len(TRAILING)]] == ["not_json"] * len(TRAILING)
    assert got[len(TRAILING) :] == [(None, 5)] * len(fine)


def test_numbers_beyond_the_range_of_a_double_are_rejected(spark):
    values = ['{"lat":1e400}', '{"lon":-1e400}', '{"lat":1e300,"lon":null}']
    rows = decode_values(envelopes(spark, [(v, "H02", 0, i, i) for i, v in enumerate(values)])).orderBy("offset").collect()
    assert [r.reject_reason for r in rows] == ["bad_type", "bad_type", None]
