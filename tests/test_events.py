"""Message decoding against a plain-Python decoder written from the rules,
over the sample messages and over messages made up here to hit every branch."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import pytest

from strata.streaming import events as EV

WHOLE = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v) if not v.is_integer() else repr(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _conv(v, kind):
    if v is None:
        return None, True
    if kind == "long":
        if isinstance(v, bool):
            return None, False
        if isinstance(v, int):
            return v, True
        if isinstance(v, str) and WHOLE.match(v.strip(" ")):
            return int(v.strip(" ")), True
        return None, False
    if kind == "double":
        if isinstance(v, bool):
            return None, False
        if isinstance(v, (int, float)):
            return float(v), True
        if isinstance(v, str) and DEC.match(v.strip(" ")):
            return float(v.strip(" ")), True
        return None, False
    if isinstance(v, str) and ISO.match(v.strip(" ")):
        ts = datetime.fromisoformat(v.strip(" ").replace("Z", "+00:00"))
        return ts.astimezone(timezone.utc).replace(tzinfo=None), True
    return None, False


def brute(message_id, data):
    """(reason, decoded fields) for one delivery."""
    try:
        body = data.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    out = {}
    ok = True
    for k, kind in EV.TYPED_KEYS.items():
        val, good = _conv(obj.get(k), kind)
        ok = ok and good
        out[k] = val
    if not ok:
        return "bad_value", None
    eid = obj.get("event_id")
    out["event_id"] = str(eid) if eid not in (None, "") else message_id
    out["fonte"] = obj["fonte"] if "fonte" in obj else EV.DEFAULT_SOURCE
    for k in ("event_type", "sg_uf", "no_municipio"):
        out[k] = obj.get(k)
    out["payload_json"] = body
    return None, out


# Made up for the test: deliveries covering every decoding branch.
MADE_UP = [
    ("m1", b'\xff\xfe{"a": 1}'),
    ("m2", b"{'event_id': 'x'}"),
    ("m3", b""),
    ("m4", b'{"event_id": "e4"'),
    ("m5", b"[]"),
    ("m6", b"null"),
    ("m7", b"42"),
    ("m8", b'"text"'),
    ("m9", b'{"event_id": "e9", "pc_alfabetizado": "71,5"}'),
    ("m10", b'{"event_id": "", "co_municipio": "310000001", "pc_alfabetizado": "71.5", "fonte": null}'),
    ("m11", b'{"co_municipio": 310000001, "event_ts": "2025-10-01T00:13:37.991528-03:00", "meta_2025": 80}'),
    ("m12", b'{"event_id": null, "event_ts": "2025-10-01T00:13:37Z", "extra": {"deep": [1, 2]}}'),
    ("m13", b'{"event_id": "e13", "event_ts": "yesterday"}'),
    ("m14", b'{"event_id": "e14", "co_municipio": 12.5}'),
    ("m15", '{"event_id": "e15", "no_municipio": "São Ôbaão", "gap_meta_2025": -1.25}'.encode()),
]


def _spark_decode(spark, rows):
    df = spark.createDataFrame([(m, datetime(2025, 10, 1), bytearray(d), None) for m, d in rows], EV.MESSAGE_SCHEMA)
    return {r["message_id"]: r for r in EV.decode(df).collect()}


def _compare(spark, rows):
    got = _spark_decode(spark, rows)
    for mid, data in rows:
        reason, want = brute(mid, bytes(data))
        r = got[mid]
        assert r["reason"] == reason, (mid, data, r["reason"], reason)
        if want is None:
            continue
        for k, v in want.items():
            g = r[k]
            if isinstance(v, float):
                assert g is not None and math.isclose(g, v, rel_tol=0, abs_tol=0), (mid, k, g, v)
            else:
                assert g == v, (mid, k, g, v)


def test_made_up_messages(spark):
    _compare(spark, MADE_UP)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_sample_messages(spark, root, sample):
    rows = [(r["message_id"], bytes(r["data"])) for r in spark.read.parquet(f"{root}/{sample}/event_messages.parquet").collect()]
    # Redeliveries share a message id and a body; keep one per id for the comparison by id.
    _compare(spark, list(dict(rows).items()))


def test_split_accounts_for_every_delivery(spark, root):
    msgs = spark.read.parquet(f"{root}/odd/event_messages.parquet")
    good, bad = EV.split_invalid(msgs)
    assert good.count() + bad.count() == msgs.count()
    assert good.where("event_id IS NULL").count() == 0


def test_published_events_decode_back(spark):
    rows = spark.createDataFrame(
        [(1, "AB", "Ção", 70.5, 71.0, 75.0, -4.5), (2, None, "B", None, 60.0, 50.0, 10.0)],
        "co_municipio long, sg_uf string, no_municipio string, pc_alfabetizado_aeeb_2025 double, "
        "pc_alfabetizado_metas_2025 double, meta_2025 double, gap_meta_2025 double",
    ).withColumn("_order", __import__("pyspark.sql.functions", fromlist=["col"]).col("co_municipio"))
    enc = EV.encode(EV.to_events(rows, "_order"))
    msgs = EV.as_messages(enc)
    back = {r["co_municipio"]: r for r in EV.decode_events(msgs).collect()}
    attrs = {r["event_type"]: r["attr_sg_uf"] for r in enc.collect()}
    assert back[1]["event_type"] == EV.EVENT_INDICATOR and back[1]["pc_alfabetizado"] == 70.5
    assert back[2]["event_type"] == EV.EVENT_TARGET and back[2]["pc_alfabetizado"] == 60.0
    assert back[1]["no_municipio"] == "Ção" and back[2]["sg_uf"] is None and attrs[EV.EVENT_TARGET] == ""
    assert back[1]["fonte"] == EV.DEFAULT_SOURCE and back[1]["gap_meta_2025"] == -4.5


def test_duplicate_ids_split_redeliveries_from_republished(spark):
    from strata.plans.event_reports import event_duplicate_ids

    # Made up for the test: one redelivery (same message), one republish (new message, same body),
    # one id reused with a different body, and a single event.
    rows = [("a", "m1", "p1"), ("a", "m1", "p1"), ("b", "m2", "p2"), ("b", "m3", "p2"),
            ("c", "m4", "p3"), ("c", "m5", "p4"), ("c", "m5", "p4"), ("d", "m6", "p5")]
    log = spark.createDataFrame(rows, "event_id string, message_id string, payload_json string")
    got = {r["event_id"]: (r["n_rows"], r["n_messages"], r["n_payloads"]) for r in event_duplicate_ids(log).collect()}
    assert got == {"a": (2, 1, 1), "b": (2, 2, 1), "c": (3, 2, 2)}


def test_only_one_whole_json_object_is_accepted(spark):
    # Bodies made up for the test.
    bodies = {
        '{"event_id":"a"}': None,
        ' {"event_id":"a","sg_uf":"X","sg_uf":"Y"} ': None,
        '{"event_id":"a"} xyz': "invalid_json",
        '{"event_id":"a"}{"event_id":"b"}': "invalid_json",
        '{"event_id":"a"},{"event_id":"b"}': "invalid_json",
        '{"event_id":"a"}],[1': "invalid_json",
    }
    rows = [(str(i), None, body.encode()) for i, body in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "message_id string, publish_time timestamp, data binary")
    found = {r["message_id"]: r for r in EV.decode(messages).collect()}
    assert [found[str(i)]["reason"] for i in range(len(bodies))] == list(bodies.values())
    assert found["1"]["sg_uf"] == "Y"
