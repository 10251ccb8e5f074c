"""CSV landing folders: each file taken once, misfit values rescued, other names skipped."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.pipeline import Lakehouse, glob_regex
from tidemark.sources.feeds import ORDER_ITEMS
from tidemark.sources.inference import infer_landing_schema
from tidemark.streaming.runner import run_available, stream_first_seen
from tidemark.workspace import new_run_folder

HEADER = "dt,order_ts,order_id,item_seq,customer_id,product_id,quantity,unit_price,unit_price_currency,discount_pct,tax_amount,channel,coupon_code"


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_csv_files_are_ingested_once(spark):
    root = new_run_folder(spark, "csv_landing").replace("file:", "")
    landing = f"{root}/landing/order_items"
    lh = Lakehouse(spark, f"{root}/lake")
    # made-up order lines for the test
    write(f"{landing}/a.csv", [
        HEADER,
        "2024-01-05,2024-01-05 10:00:00,1,1,7,70,Two,$120,INR,10%,18.00,web,SAVE10",
        "2024-01-05,2024-01-05 10:00:00,1,2,7,71,3,1299,INR,5%,abc,web,",
    ])
    lh.ingest(ORDER_ITEMS, landing, "*.csv", fmt="csv", landing_root=root)
    write(f"{landing}/b.csv", [
        HEADER + ",gift_wrap",
        "2024-01-06,2024-01-06 11:00:00,2,1,8,70,1,50,USD,0%,1.00,app,,Y",
    ])
    write(f"{landing}/c.txt", [HEADER, "2024-01-07,2024-01-07 09:00:00,3,1,9,70,1,5,USD,0%,0.50,app,"])
    lh.ingest(ORDER_ITEMS, landing, "*.csv", fmt="csv", landing_root=root)
    lh.ingest(ORDER_ITEMS, landing, "*.csv", fmt="csv", landing_root=root)
    bronze = lh.bronze(ORDER_ITEMS)
    assert bronze.count() == 3
    assert sorted(r[0] for r in bronze.select("file_path").distinct().collect()) == [
        "landing/order_items/a.csv", "landing/order_items/b.csv",
    ]
    rescued = {r.order_id * 10 + r.item_seq: r._rescued_data for r in bronze.collect()}
    assert json.loads(rescued[12]) == {"tax_amount": "abc"}
    assert json.loads(rescued[21]) == {"gift_wrap": "Y"}
    assert rescued[11] is None


def test_first_seen_keeps_state_across_runs(spark):
    root = new_run_folder(spark, "first_seen").replace("file:", "")
    src = f"{root}/in"
    spark.createDataFrame([(1, 10)], "k int, v int").write.mode("append").parquet(src)
    schema = spark.read.parquet(src).schema
    out, ckpt = f"{root}/out", f"{root}/ckpt"

    def run():
        stream = stream_first_seen(spark.readStream.schema(schema).parquet(src), ["k"])
        run_available(stream.writeStream.format("parquet").option("path", out), ckpt)

    run()
    spark.createDataFrame([(1, 99), (5, 50)], "k int, v int").write.mode("append").parquet(src)
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("k", "v").collect())
    assert got == [(1, 10), (5, 50)]


def test_shipments_take_only_csv_landed_names(spark):
    rx = glob_regex("*.csv")
    df = spark.createDataFrame([("landing/a/x.csv",), ("landing/a/x.csv.bak",), ("landing/y.txt",)], "p string")
    assert [r[0] for r in df.where(F.col("p").rlike(rx)).collect()] == ["landing/a/x.csv"]


def test_landing_schema_is_inferred_with_pinned_hints(spark):
    root = new_run_folder(spark, "infer_landing").replace("file:", "")
    # made-up order lines for the test
    write(f"{root}/a.csv", [HEADER, "2024-01-05,2024-01-05 10:00:00,1,1,7,70,2,120,INR,10,18.00,web,SAVE10"])
    schema = infer_landing_schema(spark, root, {"quantity": T.StringType(), "unit_price": T.StringType()})
    types = {f.name: f.dataType for f in schema.fields}
    assert types["quantity"] == T.StringType() and types["unit_price"] == T.StringType()
    assert types["order_id"] in (T.IntegerType(), T.LongType())
    assert types["tax_amount"] == T.DoubleType()
