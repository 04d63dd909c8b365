"""Landing CSV bar files read with the declared schema and ingested."""

from __future__ import annotations

import datetime as dt
import math
import os

from tidemark.plans.bars import ingest_bars
from tidemark.session import fresh_database, new_run_dir
from tidemark.sources import files as FS

T0 = dt.datetime(2024, 1, 1, 12, 30)

# Vendor rows made up for the test, including a NaN open, a missing volume and junk dates.
CSV_TEXT = """instrument_id,product,Date,open,high,low,close,volume,source_file,loaded_at
1,CRUDE,2024-01-02,70.5,71.0,69.0,70.9,120,landing/bars/crude/a.csv,2024-01-01T12:30:00.000Z
1,CRUDE,2024-01-02,70.5,71.0,69.0,71.2,120,landing/bars/corrections/a.csv,2024-01-05T12:30:00.000Z
1,CRUDE,2024-01-03 00:00:00,NaN,72.0,70.0,71.5,,landing/bars/crude/a.csv,2024-01-01T12:30:00.000Z
2,GASOLINE,n/a,2.1,2.2,2.0,2.15,40,landing/bars/gasoline/b.csv,2024-01-01T12:30:00.000Z
2,GASOLINE,01/03/2024,2.1,2.2,2.0,2.15,40,landing/bars/gasoline/b.csv,2024-01-01T12:30:00.000Z
"""


def test_declared_schema_and_ingest(spark):
    folder = new_run_dir(spark, "landing").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/bars.csv", "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    raw = FS.read_bar_csv(spark, folder)
    assert [f"{f.name}:{f.dataType.simpleString()}" for f in raw.schema.fields] == [
        "instrument_id:bigint", "product:string", "Date:string", "open:double", "high:double", "low:double",
        "close:double", "volume:bigint", "source_file:string", "loaded_at:timestamp"]
    rows = raw.collect()
    assert math.isnan(rows[2]["open"]) and rows[2]["volume"] is None and rows[0]["loaded_at"] == T0
    clean = {(r["instrument_id"], r["trade_date"]): r for r in ingest_bars(raw, f"{fresh_database(spark, 'ingest')}.bars").collect()}
    assert set(clean) == {(1, dt.date(2024, 1, 2)), (1, dt.date(2024, 1, 3))}
    assert clean[(1, dt.date(2024, 1, 2))]["close"] == 71.2
    assert clean[(1, dt.date(2024, 1, 3))]["open"] is None


def test_header_only_csv_reads_strings(spark):
    folder = new_run_dir(spark, "landing").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/p.csv", "w", encoding="utf-8") as fh:
        fh.write("id,name,age\n1,Alice,30\n2,Bob,25\n")
    assert FS.read_csv(spark, folder).dtypes == [("id", "string"), ("name", "string"), ("age", "string")]
    assert FS.read_csv(spark, folder, infer=True).dtypes == [("id", "int"), ("name", "string"), ("age", "int")]
