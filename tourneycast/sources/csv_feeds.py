"""Headed CSV feeds -> typed tables, with a quarantine for unparseable records.

Columns bind by header name (any order; extra columns are ignored). The text
'NaN' means a missing value. A quoted field may hold line breaks, so a record
may span lines. A record with a field that is set but does not parse as its
declared type goes to the quarantine with its table name, the failing field and
its raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourneycast.session import cut_lineage
from tourneycast.sources.tables import SCHEMAS

MISSING_TEXT = "NaN"
RAW = "_raw_text"  # the text of a record that does not parse

# Standard CSV quoting: a quote inside a quoted field is written twice.
CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}


@dataclass
class Ingested:
    table: str
    loaded: DataFrame       # typed rows, declared column order
    quarantined: DataFrame  # table_name, reason, raw_text
    records: DataFrame      # every data record with its verdict


def _header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(header=True, **CSV_OPTIONS).csv(path).columns


def _reasons(refused: DataFrame, header: list[str], declared: dict[str, str]) -> DataFrame:
    """`refused` (raw_text) with `reason`: what is wrong with the record, field by field."""
    fields = ", ".join(f"`{c}` STRING" for c in header)
    parsed = F.from_csv("raw_text", f"{fields}, `{RAW}` STRING", {**CSV_OPTIONS, "columnNameOfCorruptRecord": RAW})
    found = [F.when(F.col(f"r.{RAW}").isNotNull(), F.lit("wrong number of fields"))]
    found += [F.when((F.col(f"r.`{c}`") != MISSING_TEXT) & F.expr(f"try_cast(r.`{c}` AS {t}) IS NULL"),
                     F.concat(F.lit(f"{c} is not {t}: "), F.col(f"r.`{c}`")))
              for c, t in declared.items() if t != "string"]
    return refused.withColumn("r", parsed).select("raw_text", F.concat_ws("; ", F.array_compact(F.array(*found))).alias("reason"))


def ingest_csv(spark: SparkSession, path: str, table: str) -> Ingested:
    """Parse one headed CSV feed (a file or folder of part files), once.

    Since a record may span lines, each file is read by one task: deliver large
    feeds as part files. The parsed records are checkpointed, so that the loaded
    rows, the quarantine and the counts come from the same pass over the text.
    """
    header = _header(spark, path)
    declared = SCHEMAS[table]
    missing = [c for c in declared if c not in header]
    if missing:
        raise ValueError(f"{table}: header lacks {missing}")
    schema = ", ".join(f"`{c}` {declared.get(c, 'string')}" for c in header)
    records = cut_lineage(
        spark.read.schema(f"{schema}, `{RAW}` STRING")
        .options(header=True, multiLine=True, nullValue=MISSING_TEXT, columnNameOfCorruptRecord=RAW, **CSV_OPTIONS).csv(path))
    ok = F.col(RAW).isNull()
    refused = _reasons(records.filter(~ok).select(F.col(RAW).alias("raw_text")), header, declared)
    return Ingested(table, records.filter(ok).select(*declared),
                    refused.select(F.lit(table).alias("table_name"), "reason", "raw_text"), records.select(ok.alias("ok")))


def ingest_report(parts: list[Ingested]) -> DataFrame:
    """rows_read, rows_loaded, rows_quarantined per table, in one pass each."""
    out = None
    for p in parts:
        counts = p.records.agg(F.count(F.lit(1)).alias("rows_read"),
                             F.count_if("ok").alias("rows_loaded"),
                             F.count_if(~F.col("ok")).alias("rows_quarantined"))
        row = counts.select(F.lit(p.table).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def ingest_feeds(spark: SparkSession, csv_paths: dict[str, str], out_dir: str) -> DataFrame:
    """Load every feed, write typed tables and the quarantine, return the report."""
    parts = [ingest_csv(spark, path, table) for table, path in csv_paths.items()]
    for p in parts:
        p.loaded.write.mode("errorifexists").parquet(f"{out_dir}/{p.table}")
    quarantine = parts[0].quarantined
    for p in parts[1:]:
        quarantine = quarantine.unionByName(p.quarantined)
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return ingest_report(parts)
