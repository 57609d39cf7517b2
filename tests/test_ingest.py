"""Ingest readers on small invented export files: typing, quarantine, nested JSON."""

from __future__ import annotations

import datetime as dt
import json
import os

from sheaf.operators import posts as O
from sheaf.plans import ingest as PI


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_retail_csv_typed_with_quarantine(spark, scratch):
    # Invoice lines made up for this test; three have a field that is not of its type.
    text = (
        "invoice_no;stock_code;description;quantity;invoice_date;unit_price;customer_id;country\n"
        "A-1;KT9;blue  kettle ;7;03.02.2031 10:15;12.4;901;Norway\n"
        "CA-2;Z;goodwill;-3;03.02.2031 11:05;4.0;;Norway\n"
        "A-3;LP4;;2;04.02.2031 09:00;8.1;902;Chile\n"
        "A-4;LP5;lamp;two;04.02.2031 09:00;8.1;902;Chile\n"
        "A-6;LP7;lamp;2;04.02.2031 09:00;5d;902;Chile\n"
        "A-5;LP6;lamp;2;31.02.2031 09:00;8.1;902;Chile\n"
    )
    src = _write(f"{scratch}/retail", "part-0.csv", text)
    typed, bad = PI.read_retail_lines(spark, src)
    rows = {r.invoice_no: r for r in typed.collect()}
    assert sorted(rows) == ["A-1", "A-3", "CA-2"]
    r = rows["A-1"]
    assert r.description == "blue  kettle " and r.quantity == 7 and r.customer_id == 901
    assert r.invoice_date == dt.datetime(2031, 2, 3, 10, 15)
    assert rows["CA-2"].customer_id is None and rows["CA-2"].quantity == -3
    assert rows["A-3"].description is None
    assert sorted(x.invoice_no for x in bad.collect()) == ["A-4", "A-5", "A-6"]
    assert dict(typed.dtypes)["invoice_date"] == "timestamp_ntz"


def test_measurements_csv_inferred_with_quarantine(spark, scratch):
    # Measurements made up for this test, with a long line, a short one and a trailer.
    text = (
        "record_id,pregnancies,glucose,blood_pressure,skin_thickness,insulin,bmi,pedigree,age,outcome\n"
        "1,9,201,44,12,7,40.5,1.25,77,1\n"
        "2,0,,51,13,8,19.75,2.5,18,0\n"
        "3,4,99,55,14,6,20.5,1.5,30,0,extra\n"
        "4,few\n"
        "end of file, 2 rows\n"
    )
    src = _write(f"{scratch}/m", "part-0.csv", text)
    table, bad = PI.read_measurements(spark, src)
    types = dict(table.dtypes)
    assert types["record_id"] == "bigint" and types["glucose"] == "int" and types["bmi"] == "double"
    rows = {r.record_id: r for r in table.collect()}
    assert sorted(rows) == [1, 2] and rows[2].glucose is None
    assert bad.count() == 3
    written = PI.run_measurements_ingest(spark, src, f"{scratch}/m-out")
    assert written.dtypes == table.dtypes and written.count() == 2
    assert spark.read.parquet(f"{scratch}/m-out/quarantine").count() == 3


def test_posts_json_nested_schema(spark, scratch):
    # Invented posts: missing keys, NULL actor, empty language list.
    lines = [
        {"id": "p1", "posted_time": "2025-01-01T10:00:00.123456+00:00", "verb": "post", "body": "hi\nthere",
         "actor": {"id": "a1", "displayName": " Ann ", "languages": ["ru", "en"], "followersCount": 3},
         "generator": {"displayName": "App"}},
        {"id": "p2", "posted_time": "2025-01-01T12:00:00+02:00", "verb": "share"},
        {"id": "p3", "posted_time": "2025-01-01T10:00:00Z", "verb": "post", "actor": {"id": "a2", "languages": []}},
    ]
    src = _write(f"{scratch}/posts", "part-0.json", "\n".join(json.dumps(x, ensure_ascii=False) for x in lines))
    posts = PI.run_posts_ingest(spark, src, f"{scratch}/out")
    rows = {r.id: r for r in posts.collect()}
    assert rows["p1"].actor.languages == ["ru", "en"] and rows["p1"].actor.displayName == " Ann "
    assert rows["p1"].body == "hi\nthere"
    assert rows["p2"].actor is None and rows["p2"].body is None
    assert rows["p3"].actor.languages == [] and rows["p3"].actor.displayName is None
    assert posts.schema == O.POSTS_SCHEMA
