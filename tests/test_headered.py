"""CSV lines read by their own header, against Python's csv module and by hand.

All lines are made up for the tests, but for those of the shipment archive.
"""

import csv
import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import archive
from tidemark.plans.archive import LINE_SCHEMA, HeaderedTable
from tidemark.plans.pipeline import Lakehouse
from tidemark.sources.feeds import SHIPMENT_LINES
from tidemark.sources.headered import header_names, named_values, split_fields
from tidemark.sources.landing import landed_stream
from tidemark.workspace import new_run_folder


@pytest.mark.parametrize("line,fields", [
    ("a,b", ["a", "b"]), (",b,", ["", "b", ""]), ("", [""]), ('"a,b",c', ["a,b", "c"]), ('"say ""hi""",', ['say "hi"', ""]),
    (' "a" ,b', [' "a" ', "b"]), ('"open,b', ['"open', "b"]), ('"a"b,c', ['"a"b', "c"]), ('""', [""]), ("é,日 本", ["é", "日 本"]),
    ("x" * 200_000 + ',"' + '""' * 2_000 + '"', ["x" * 200_000, '"' * 2_000]),
])
def test_fields_of_a_line(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


@pytest.mark.parametrize("header,line,values", [
    ("b,a", "1,2", {"b": "1", "a": "2"}), ("a,A", "1,2", {"a": "1", "A": "2"}), ("a", "1,2,,4", {"a": "1", "_c1": "2", "_c3": "4"}),
    ("a,b,c", "1", {"a": "1"}), ("a,a,,_c0", "1,2,3,4", {"a": "1", "_c1": "2", "_c2": "3", "_c3": "4"}), (None, "1", {"_c0": "1"}), ("a", None, {}),
])
def test_values_are_named_by_the_header(spark, header, line, values):
    row = spark.createDataFrame([(header, line)], "header string, line string")
    names = row.select("line", split_fields(F.col("header")).alias("fields")).select("line", header_names(F.col("fields")).alias("names"))
    assert names.select(named_values(F.col("names"), F.col("line"))).first()[0] == values


def by_csv_module(path):
    """{(file, line number): (shipment_id, order_id, order_dt, carrier, the rest)}"""
    lines = pd.read_parquet(path)[["source_file", "line_no", "line"]]
    fields = {(file, number): next(csv.reader([line])) for file, number, line in lines.itertuples(index=False)}
    found = {}
    for (file, number), texts in fields.items():
        if number > 1:
            rest = {name: text for name, text in zip(fields[file, 1], texts) if text}
            order = rest.get("order_id", "")
            order = int(order) if re.fullmatch("[+-]?[0-9]+", order) and abs(int(order)) < 2**63 else None
            if order is not None:
                rest.pop("order_id")
            found[file, number] = (rest.pop("shipment_id", None), order, rest.pop("order_dt", None), rest.pop("carrier", None), rest)
    return found


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_archive_equals_the_csv_module(spark, sf):
    rows = archive.ingest_shipment_archive(spark, data_dir(sf)).collect()
    found = {(r.file_path, r.line_no): (r.shipment_id, r.order_id, r.order_dt, r.carrier, json.loads(r._rescued_data or "{}")) for r in rows}
    assert len(rows) == len(found)
    assert found == by_csv_module(os.path.join(data_dir(sf), "shipment_archive.parquet"))


def land(spark, folder, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    lines.withColumn("landed_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.mode("append").parquet(folder)


def test_runs_append_each_line_once_also_after_a_stop(spark, monkeypatch):
    root = new_run_folder(spark, "headered")
    take = lambda table: table.take(landed_stream(spark, f"{root}/landing", LINE_SCHEMA, "*.parquet"))
    table = HeaderedTable(spark, f"{root}/table", archive.SHIPMENT_COLUMNS)
    land(spark, f"{root}/landing", {"a": ["order_id,shipment_id", "1,A", "2,B"]})
    take(table)
    take(table)
    # a file landed again with one more line, and a new one whose run stops before its rows are written
    land(spark, f"{root}/landing", {"a": ["shipment_id,order_id", "A,1", "B,2", "C,3"], "b": ["carrier,order_id", "X,8x"]})
    stopping = HeaderedTable(spark, table.root, table.columns)
    with monkeypatch.context() as patch:
        patch.setattr(archive, "typed_columns", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            take(stopping)
    take(table)
    take(table)
    rows = table.read().select("source_file", "line_no", "shipment_id", "order_id", "carrier", "_rescued_data")
    assert sorted(map(tuple, rows.collect())) == [
        ("a", 2, "A", 1, None, None), ("a", 3, "B", 2, None, None), ("a", 4, "C", 3, None, None), ("b", 2, None, None, "X", '{"order_id":"8x"}'),
    ]


def test_first_run_pins_columns_and_types(spark):
    root = new_run_folder(spark, "pinned")
    table = HeaderedTable(spark, f"{root}/table")
    for files in (
        {"a": ["n,day,none,file path", "1,2024-01-01,,x", "2,,,y"], "b": ["N,n", "1.5,-3"]},
        {"c": ["n,day,new", "4,01/02/2024,z", "4.0,2024-01-02,"]},
    ):
        land(spark, f"{root}/landing", files)
        table.take(landed_stream(spark, f"{root}/landing", LINE_SCHEMA, "*.parquet"))
    assert sorted(map(tuple, table.value_counts().collect())) == [
        ("N", "double", 1, 0), ("day", "date", 2, 1), ("file path", "string", 2, 0), ("n", "int", 4, 1),
        ("new", None, 0, 1), ("none", "string", 0, 0),
    ]


def test_csv_folder_is_read_by_header(spark):
    root = new_run_folder(spark, "csv_folder").removeprefix("file:")
    os.makedirs(f"{root}/landing")
    files = {"a": "carrier,order_id,driver,shipment_id\nDHL,7,Ann,S1\n\nUPS,x9,,S2\n", "b": "order_id,shipment_id\r\n8,S3\r\n"}
    for name, text in files.items():
        with open(f"{root}/landing/{name}.csv", "w", newline="") as f:
            f.write(text)
    lake = Lakehouse(spark, f"{root}/lake")
    for _ in range(2):
        lake.ingest(SHIPMENT_LINES, f"{root}/landing", "*.csv", fmt="csv", landing_root=root)
    rows = lake.bronze(SHIPMENT_LINES).select("file_path", "line_no", "shipment_id", "order_id", "carrier", "_rescued_data")
    assert sorted(map(tuple, rows.collect())) == [
        ("landing/a.csv", 2, "S1", 7, "DHL", '{"driver":"Ann"}'), ("landing/a.csv", 4, "S2", None, "UPS", '{"order_id":"x9"}'),
        ("landing/b.csv", 2, "S3", 8, None, None),
    ]
