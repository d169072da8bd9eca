"""Bronze and silver rules on hand-built photo messages, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

from silverline.plans import photos


def _msg(offset, record):
    value = None if record is None else (record if isinstance(record, str) else json.dumps(record))
    return (offset, None if value is None else b"k", None if value is None else value.encode("utf-8"),
            "rover-photos", 0, dt.datetime(2026, 1, 1))


def _record(i, **changes):
    rec = {"id": i, "sol": 5, "camera": {"id": 1, "name": "NAVL", "rover_id": 9, "full_name": "Nav"},
           "img_src": f"img/{i}", "earth_date": "2020-02-29",
           "rover": {"id": 9, "name": "Tessa", "landing_date": "x", "launch_date": "y", "status": "active"}}
    rec.update(changes)
    return rec


# Made-up messages for the test, one per rule.
MESSAGES = [
    _msg(1, _record(1)),                                        # complete
    _msg(2, None),                                              # NULL value
    _msg(3, '{"id": 3, "sol": 5, "camera": {"name": "NAVL"'),   # truncated
    _msg(4, "null"),                                            # JSON null
    _msg(5, "[1, 2]"),                                          # not an object
    _msg(6, _record(6, sol="five")),                            # wrongly typed sol
    _msg(7, _record(7, camera=None)),                           # no camera
    _msg(8, _record(8, camera={"name": " navl "})),             # lower case with spaces
    _msg(9, _record(9, earth_date="2019-13-45")),               # impossible date
    _msg(10, _record(10, earth_date="N/A")),                    # junk date
    _msg(11, _record(11, sol=250)),                             # last kept sol
    _msg(12, _record(12, sol=251)),                             # first dropped sol
    _msg(13, _record(13, sample_type="subframe")),              # newer field
    _msg(14, _record(14, img_src="x" * 20000)),                 # very long text
    _msg(15, _record(1)),                                       # re-published copy of 1
]


def _messages(spark):
    return spark.createDataFrame(MESSAGES, photos.MESSAGE_LOG)


def test_bronze_rules(spark):
    rows = photos.decode_messages(_messages(spark)).collect()
    assert len(rows) == len(MESSAGES)
    empty = [r for r in rows if all(v is None for v in r)]
    assert len(empty) == 4                                       # NULL, truncated, null, array
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    assert by_id[6][0].sol is None and by_id[6][0].camera_name == "NAVL"
    assert by_id[7][0].camera_name is None and by_id[7][0].camera_id is None
    assert by_id[8][0].camera_name == " navl "
    assert by_id[13][0].sample_type == "subframe" and by_id[1][0].sample_type is None
    assert len(by_id[14][0].img_src) == 20000
    assert len(by_id[1]) == 2


def test_silver_rules(spark):
    silver = photos.refine(photos.decode_messages(_messages(spark))).collect()
    ids = sorted(r.id for r in silver)
    # Dropped: empty rows, wrong sol type, no camera, sol above 250. Copies stay.
    assert ids == [1, 1, 8, 9, 10, 11, 13, 14]
    dates = {r.id: r.earth_date for r in silver}
    assert dates[1] == dt.datetime(2020, 2, 29) and dates[9] is None and dates[10] is None
    counts = {(r.camera_name, r.sol): r.photo_count
              for r in photos.camera_sol_date_counts(spark.createDataFrame(silver, photos.SILVER))
              .groupBy("camera_name", "sol").sum("photo_count")
              .withColumnRenamed("sum(photo_count)", "photo_count").collect()}
    assert counts == {("NAVL", 5): 6, (" navl ", 5): 1, ("NAVL", 250): 1}


def test_undecodable_and_republished(spark):
    bad = {r.msg_offset: r.reason for r in photos.undecodable_messages(_messages(spark)).collect()}
    assert bad == {2: "null_value", 3: "malformed_json", 4: "malformed_json", 5: "malformed_json"}
    rep = photos.republished_messages(_messages(spark)).collect()
    assert [(r.msg_key, r.copies) for r in rep] == [("k", len(MESSAGES) - 1)]
