"""Property test: random activity records, mutated in the ways a feed goes wrong,
decode the same in Spark as in the brute-force decoder."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute_decode import FIELDS, decode as brute
from clickledger.operators import messages as msg

INT32 = st.integers(-(1 << 31), (1 << 31) - 1)
INT64 = st.integers(-(1 << 63), (1 << 63) - 1)
ODD_NUMBER = st.one_of(
    st.integers(1 << 31, 1 << 70), st.integers(-(1 << 70), -(1 << 31) - 1),
    st.floats(allow_nan=False, allow_infinity=False), st.booleans(), st.none(),
    st.text(alphabet="0123456789", min_size=1, max_size=5), st.just({"n": 1}), st.just([1]))
TEXT = st.text(alphabet="abcdefghijklmnopqrstuvwxyzSITE éü中 ", max_size=12)
REFERRER = st.one_of(TEXT, st.none(), INT32, st.just({"a": [1, 2]}))


@st.composite
def record(draw):
    """A made-up activity record as JSON text, possibly damaged."""
    fields = []
    for name in FIELDS:
        if name == "referrer":
            value = draw(REFERRER)
        elif draw(st.integers(0, 9)) == 0:
            value = draw(ODD_NUMBER)
        else:
            value = draw(INT64 if name == "timeStamp" else INT32)
        if draw(st.integers(0, 19)) != 0:
            fields.append((name, value))
    if draw(st.booleans()):
        fields.append((draw(st.sampled_from(FIELDS + ["timestamp", "extra"])), draw(st.one_of(INT32, TEXT))))
    body = "{" + ",".join(json.dumps(k) + ":" + json.dumps(v, ensure_ascii=False) for k, v in fields) + "}"
    damage = draw(st.integers(0, 9))
    if damage == 0:
        body = body[: draw(st.integers(0, max(len(body) - 1, 0)))]
    elif damage == 1:
        body = body + " #" + str(draw(st.integers(0, 999)))
    elif damage == 2:
        body = body.replace('"', "'")
    elif damage == 3:
        body = "[" + body + "]"
    elif damage == 4:
        body = draw(st.sampled_from(["", " \t\n", "null", "42", "hello"]))
    return body


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record(), min_size=100, max_size=200))
def test_spark_decode_matches_brute_force(spark, values):
    rows = [(i, bytearray(v.encode("utf-8"))) for i, v in enumerate(values)]
    env = (spark.createDataFrame(rows, "offset long, value binary")
           .withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)))
    got = {r.offset: r for r in msg.decode_messages(env, keep=["offset"]).collect()}
    for i, v in enumerate(values):
        reason, fields = brute(v)
        r = got[i]
        assert r.reason == reason, v
        if reason is None:
            assert tuple(r[n] for n in FIELDS) == tuple(fields[n] for n in FIELDS), v
