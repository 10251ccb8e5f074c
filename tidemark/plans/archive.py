"""Tables fed from CSV files that each have their own header.

``HeaderedTable`` appends the lines of newly landed files to a bronze table, with
declared columns or with columns inferred by its first run.  A batch writes one
folder of its own, so a batch that runs again after a stop replaces what it had
written, and nothing is lost or doubled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.feeds import LINEAGE
from tidemark.sources.headered import header_names, header_of, named_values, number_lines, split_fields, typed_columns
from tidemark.sources.inference import TYPES, infer_value_types
from tidemark.sources.landing import RESCUED, landed_stream
from tidemark.streaming.runner import pin_schema, pinned_schema, run_available
from tidemark.workspace import new_run_folder

ARCHIVE = "shipment_archive"
BATCH = "_batch"


def _schema(**kinds: str) -> T.StructType:
    return T.StructType([T.StructField(name, TYPES[kind]) for name, kind in kinds.items()])


LINE_SCHEMA = _schema(source_file="string", line_no="int", line="string", landed_at="timestamp")
SHIPMENT_COLUMNS = _schema(shipment_id="string", order_id="bigint", order_dt="string", carrier="string")


@dataclass
class HeaderedTable:
    """A bronze table below ``root`` of the lines of CSV files, read by header name.

    Without ``columns``, the first run takes the columns that its headers name
    and infers their types from all its values; later runs keep them.
    """

    spark: SparkSession
    root: str
    columns: T.StructType | None = None

    def take(self, lines: DataFrame) -> None:
        """Append what a stream of lines brings: (source_file, line_no, line, landed_at), or as ``csv_line_stream``.

        Line 1 of a file is its header.  Lines that the table holds already,
        as a file landed again, are left out.
        """
        run_available(lines.writeStream.foreachBatch(self._append), f"{self.root}/_checkpoint")

    def _append(self, batch: DataFrame, number: int) -> None:
        lines = batch if "line_no" in batch.columns else number_lines(batch)
        headers = lines.where("line_no = 1").select("source_file", split_fields(F.col("line")).alias("fields"))
        headers = headers.select("source_file", header_names(F.col("fields")).alias("names"))
        headers.write.mode("overwrite").parquet(f"{self.root}/headers/{BATCH}={number}")
        new = F.col(BATCH) == number
        latest = self.headers().groupBy("source_file").agg(
            F.max_by("names", BATCH).alias("names"), F.max(new).alias("new"), F.max(~new).alias("known")
        )
        rows = lines.where("line_no > 1")
        again = latest.where("new and known").select("source_file")
        if not again.isEmpty():
            held = self.read().where(F.col(BATCH) != number).join(again, "source_file", "left_semi")
            rows = rows.join(held.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
        rows = rows.join(latest.select("source_file", "names"), "source_file", "left")
        rows = rows.select(*LINEAGE, named_values(F.col("names"), F.col("line")).alias("values"))
        schema = self.columns or pinned_schema(self.spark, self.root) or pin_schema(self.spark, self.root, self._infer(rows))
        rows = rows.select(*typed_columns(F.col("values"), schema), *LINEAGE)
        rows.write.mode("overwrite").parquet(f"{self.root}/rows/{BATCH}={number}")

    def _infer(self, rows: DataFrame) -> T.StructType:
        """Columns for all names in headers so far; those that differ only in case or marks get different columns."""
        named = self.headers().select(F.explode("names").alias("column_name"), F.lit(None).cast("string").alias("text"))
        values = rows.select(F.explode("values").alias("column_name", "text"))
        taken = {name.lower() for name in (*LINEAGE, RESCUED, BATCH)}
        fields = []
        for name, kind in sorted(infer_value_types(named.union(values)).collect()):
            plain = column = re.sub(r"\W", "_", name)
            n = 1
            while column.lower() in taken:
                n += 1
                column = f"{plain}_{n}"
            taken.add(column.lower())
            fields.append(T.StructField(column, TYPES[kind], True, {"header": name}))
        return T.StructType(fields)

    def headers(self) -> DataFrame:
        """(source_file, names, _batch) of every file taken."""
        return self.spark.read.parquet(f"{self.root}/headers")

    def read(self) -> DataFrame:
        """All rows: the columns, ``_rescued_data``, the lineage and ``_batch``."""
        return self.spark.read.parquet(f"{self.root}/rows")

    def stream(self) -> DataFrame:
        """Rows appended since this stream's last run."""
        return self.spark.readStream.schema(self.read().schema).parquet(f"{self.root}/rows")

    def value_counts(self) -> DataFrame:
        """For each column name in any header, how many values are in its column and how many were rescued."""
        schema, rows = self.columns or pinned_schema(self.spark, self.root), self.read()
        kinds = {data_type: kind for kind, data_type in TYPES.items()}
        pinned = [(header_of(f), kinds.get(f.dataType, f.dataType.simpleString())) for f in schema.fields]
        pinned = self.spark.createDataFrame(pinned, "column_name string, pinned_type string")
        held = F.array(*[F.when(F.col(f.name).isNotNull(), F.lit(header_of(f))) for f in schema.fields]).cast("array<string>")
        held = rows.select(F.explode(F.array_compact(held)).alias("column_name"))
        loaded = held.groupBy("column_name").agg(F.count("*").alias("loaded_values"))
        rescued = rows.select(F.explode(F.from_json(RESCUED, "map<string,string>")).alias("column_name", "text"))
        rescued = rescued.groupBy("column_name").agg(F.count("*").alias("rescued_values"))
        names = self.headers().select(F.explode("names").alias("column_name"))
        names = names.union(rescued.select("column_name")).distinct()
        for counts in (pinned, loaded, rescued):
            names = names.join(counts, "column_name", "left")
        return names.fillna(0, ["loaded_values", "rescued_values"])


def ingest_shipment_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archived shipment files in a bronze table, whatever their column order, with all other values rescued."""
    table = HeaderedTable(spark, new_run_folder(spark, "shipment_archive"), SHIPMENT_COLUMNS)
    table.take(landed_stream(spark, source_dir, LINE_SCHEMA, f"{ARCHIVE}.parquet"))
    return table.read().select(*SHIPMENT_COLUMNS.names, RESCUED, F.col("source_file").alias("file_path"), "line_no")
