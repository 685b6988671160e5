"""Warehouse-level jobs: intake counters, the good/rejected split, fitting rows to a table,
additive schema changes, the Parquet export and the verified snapshot publication.

All of them are scans with projections and small global aggregates; the only shuffles are the
"latest fetch per URL or endpoint" choices, which move ids, never page bodies. Outputs are
written to folders under the cluster's shared checkpoint directory (or a folder the caller
names) and read back to verify them, so a reported count is a count of what was written.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsonfmt import canonical_json
from ..operators import pages as P
from ..operators.merge import write_version
from ..session import prepare, shared_dir
from ..sources.payloads import intake_payloads, jarray, jdouble, jint_lenient, jstr, vget
from ..sources.tables import SCHEMAS, WAREHOUSE_TABLES, read_table
from . import snapshot as snap

# ---------------------------------------------------------------- intake counters

# Endpoints that name one entity or one whole directory: a later fetch replaces an earlier one.
# List pages (proMatches) and feed configuration documents each carry their own entries.
REPLACED_ENDPOINTS = r"^(matches|teams)/|^(heroes|leagues|proPlayers)$"


def payload_status(payloads: DataFrame) -> DataFrame:
    """Payloads with ``endpoint_kind`` and ``reason``: the intake reason, or 'superseded' for a
    valid body whose entity or directory endpoint was fetched from the same source again later."""
    intake = intake_payloads(payloads).select("payload_id", "source", "endpoint", "endpoint_kind", "fetched_at",
                                              "reject_reason")
    replaceable = F.col("endpoint").rlike(REPLACED_ENDPOINTS) & F.col("reject_reason").isNull()
    latest = (intake.where(replaceable).groupBy("source", "endpoint")
              .agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("_latest")))
    j = intake.join(latest, ["source", "endpoint"], "left")
    reason = F.coalesce(F.col("reject_reason"),
                        F.when(replaceable & (F.col("payload_id") != F.col("_latest")), F.lit("superseded")))
    return j.select("payload_id", "source", "endpoint_kind", reason.alias("reason"))


def page_status(pages: DataFrame) -> DataFrame:
    intake = P.intake_pages(pages)
    return pages.select("page_id", "source", "kind").join(intake.select("page_id", "reject_reason"), "page_id") \
        .withColumnRenamed("reject_reason", "reason")


def _counts(df: DataFrame, item: str) -> DataFrame:
    r = F.col("reason")
    return (df.groupBy("source", F.col(item).alias("item"))
            .agg(F.count("*").alias("offered"),
                 F.count_if(r.isNotNull() & (r != "superseded")).alias("rejected"),
                 F.count_if(r == "superseded").alias("superseded"))
            .withColumn("accepted", F.col("offered") - F.col("rejected") - F.col("superseded")))


def load_summary(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Records offered, rejected, superseded and accepted per source and page kind or endpoint kind."""
    return _counts(page_status(pages), "kind").unionByName(_counts(payload_status(payloads), "endpoint_kind"))


# ---------------------------------------------------------------- good / rejected split


def split_records(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per landed record: record_type, record_id, good and reason.

    A superseded page is good (it is a valid page, only not the current one); payloads keep
    their intake reason.
    """
    p = P.intake_pages(pages).select(
        F.lit("page").alias("record_type"), F.col("page_id").alias("record_id"),
        F.when(F.col("reject_reason") != "superseded", F.col("reject_reason")).alias("reason"))
    q = intake_payloads(payloads).select(
        F.lit("payload").alias("record_type"), F.col("payload_id").alias("record_id"),
        F.col("reject_reason").alias("reason"))
    return p.unionByName(q).select("record_type", "record_id", F.col("reason").isNull().alias("good"), "reason")


def write_quarantine(split: DataFrame, pages: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Rejected records with their reason and source fields (endpoint for payloads) in ``folder``."""
    bad = split.where(~F.col("good"))
    pg = pages.select(F.lit("page").alias("record_type"), F.col("page_id").alias("record_id"), "source",
                      F.col("url").alias("locator"), "fetched_at")
    pl = payloads.select(F.lit("payload").alias("record_type"), F.col("payload_id").alias("record_id"), "source",
                         F.col("endpoint").alias("locator"), "fetched_at")
    bad.join(pg.unionByName(pl), ["record_type", "record_id"], "left").write.mode("errorifexists").parquet(folder)


# ---------------------------------------------------------------- conform rows


def lenient_field(v: Column, name: str, data_type: T.DataType) -> Column:
    """One JSON field read as ``data_type``: whole numbers from JSON numbers (fractions truncate)
    or digit text, doubles from numbers, trimmed non-empty text, typed arrays; else NULL."""
    path = f"$.{name}"
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return jint_lenient(v, path).cast(data_type)
    if isinstance(data_type, T.DoubleType):
        text = F.trim(jstr(v, path))
        return F.coalesce(jdouble(v, path), F.when(text.rlike(r"^-?\d+(\.\d+)?$"), text.try_cast("double")))
    if isinstance(data_type, T.StringType):
        return F.nullif(F.trim(jstr(v, path)), F.lit(""))
    if isinstance(data_type, T.ArrayType):
        return F.try_variant_get(vget(v, path), "$", data_type.simpleString())
    return F.try_variant_get(vget(v, path), "$", data_type.simpleString())


def conform(records: DataFrame, target: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Fit JSON records (column ``v``, VARIANT) to ``target``: declared columns only, each cast
    leniently, unknown keys dropped; rows whose declared columns are all NULL are dropped."""
    keep = keep or []
    cols = [lenient_field(F.col("v"), f.name, f.dataType).alias(f.name) for f in target.fields]
    out = records.select(*keep, *cols)
    any_value = F.lit(False)
    for f in target.fields:
        any_value = any_value | F.col(f.name).isNotNull()
    return out.where(any_value)


# Columns of a player-game row that an API player record may carry under the same name.
PLAYER_ROW = T.StructType([f for f in SCHEMAS["stored_player_stats"].fields
                           if f.name not in ("id", "source", "source_id", "game_id", "team_id", "created_at",
                                             "updated_at")])


def conform_player_records(payloads: DataFrame) -> DataFrame:
    """Player records of valid match details fitted to the player-game table layout."""
    details = intake_payloads(payloads.where(F.col("endpoint").startswith("matches/"))).where(
        F.col("reject_reason").isNull())
    players = details.select("payload_id", F.posexplode(jarray(F.col("v"), "$.players")).alias("record_position", "v"))
    return conform(players.where(F.schema_of_variant("v").startswith("OBJECT")), PLAYER_ROW,
                   ["payload_id", F.col("record_position").cast("int").alias("record_position")])


# ---------------------------------------------------------------- schema evolution

# Columns the extractors produce that the stored tables may not have yet.
NEW_COLUMNS: dict[str, list[T.StructField]] = {
    "stored_games": [T.StructField("mega_creeps_team", T.StringType()),
                     T.StructField("first_blood_seconds", T.LongType()),
                     T.StructField("duration_seconds", T.LongType())],
    "stored_player_stats": [T.StructField("backpack_items", T.ArrayType(T.StringType())),
                            T.StructField("skill_build", T.ArrayType(T.StringType())),
                            T.StructField("lane_assignment", T.StringType()),
                            T.StructField("kda", T.StringType())],
}


def evolve(df: DataFrame, wanted: list[T.StructField]) -> tuple[DataFrame, list[tuple[str, str, str]]]:
    """``df`` with every wanted column it lacks added as NULL; existing columns are never dropped
    or retyped (a wanted column that exists with another type keeps its stored type).

    Returns the evolved frame and (column, type, status) for every column of the result.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    out = df
    status = [(n, t.simpleString(), "kept") for n, t in have.items()]
    for f in wanted:
        if f.name not in have:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
            status.append((f.name, f.dataType.simpleString(), "added"))
        elif have[f.name] != f.dataType:
            status = [(n, t, "type_kept" if n == f.name else s) for n, t, s in status]
    return out, status


def schema_report(spark: SparkSession, table: str, evolved: DataFrame,
                  status: list[tuple[str, str, str]]) -> DataFrame:
    """Per column of an evolved table: its type, whether it was added, and its non-NULL rows."""
    counts = evolved.agg(*[F.count(F.col(n)).alias(n) for n, _, _ in status])
    meta = spark.createDataFrame([(table, n, t, s, i) for i, (n, t, s) in enumerate(status)],
                                 "table_name string, column_name string, data_type string, status string, pos int")
    stacked = counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"),
                                                        F.col(n).alias("non_null_rows")) for n, _, _ in status])))
    return meta.join(stacked, "column_name").orderBy("pos").select(
        "table_name", "column_name", "data_type", "status", "non_null_rows")


# ---------------------------------------------------------------- export


def export_frame(df: DataFrame) -> DataFrame:
    """Nested columns rendered as canonical JSON text (sorted keys; empty or NULL gives NULL)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(canonical_json(f.name, f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write one Parquet output per table (empty ones too), read each back and report its rows.

    Raises if a table read back does not have the rows it was written with.
    """
    rows = []
    for name, df in tables.items():
        out = export_frame(df)
        path = f"{folder.rstrip('/')}/{name}"
        out.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path).count()
        expected = df.count()
        if written != expected:
            raise RuntimeError(f"export of {name}: wrote {written} rows, table has {expected}")
        rows.append((name, written))
    rows.append((None, sum(n for _, n in rows)))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# ---------------------------------------------------------------- snapshot publication

DATA_FILES = ("csv", "json", "parquet")


def publish_snapshot(spark: SparkSession, matches: DataFrame, folder: str,
                     as_of: dt.date = snap.DEFAULT_AS_OF) -> DataFrame:
    """Publish the match snapshot as Parquet, JSON and CSV with a manifest, and verify it.

    ``folder`` must not exist yet: a publication never replaces files it did not write.

    The snapshot is computed once into Parquet; JSON and CSV are written from those files, so
    the three formats hold the same rows. The manifest is written last, after every data
    file. Each format is read back and counted; any difference raises.
    """
    base = folder.rstrip("/")
    rows = snap.match_snapshot(matches, as_of)
    rows.write.mode("errorifexists").parquet(f"{base}/data.parquet")
    data = spark.read.parquet(f"{base}/data.parquet")
    data.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{base}/data.json")
    (data.write.mode("errorifexists").option("header", "true").option("escape", '"').option("nullValue", "")
     .csv(f"{base}/data.csv"))
    quality = snap.snapshot_quality(matches, as_of).first().asDict()
    record_count = data.count()
    manifest = {
        "source": "warehouse", "game": "dota2", "generated_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "record_count": record_count, "schema_version": snap.SCHEMA_VERSION, "columns": snap.SNAPSHOT_COLUMNS,
        "files": [f"data.{k}" for k in DATA_FILES], "stats": quality, "id_strategy": snap.ID_STRATEGY,
    }
    counts = {
        "parquet": spark.read.parquet(f"{base}/data.parquet").count(),
        "json": spark.read.json(f"{base}/data.json").count(),
        "csv": spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(f"{base}/data.csv").count(),
    }
    bad = {k: n for k, n in counts.items() if n != record_count}
    if bad:
        raise RuntimeError(f"published snapshot differs from {record_count} rows: {bad}")
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("errorifexists") \
        .text(f"{base}/manifest.json")
    return spark.createDataFrame(
        [(record_count, quality["dropped_no_teams"], quality["dropped_missing_source_id"], quality["status_mapped"],
          quality["status_heuristic"], quality["date_status_anomaly"], quality["rows_out"], snap.SCHEMA_VERSION,
          snap.ID_STRATEGY, sorted(DATA_FILES), not bad)],
        "record_count bigint, dropped_no_teams bigint, dropped_missing_source_id bigint, status_mapped bigint, "
        "status_heuristic bigint, date_status_anomaly bigint, rows_out bigint, schema_version string, "
        "id_strategy string, files array<string>, verified boolean")


# ---------------------------------------------------------------- jobs


def load_summary_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return load_summary(read_table(spark, root, "web_pages"), read_table(spark, root, "api_payloads"))


def quarantine_split_job(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    prepare(spark)
    pages, payloads = read_table(spark, root, "web_pages"), read_table(spark, root, "api_payloads")
    split = split_records(pages, payloads)
    write_quarantine(split, pages, payloads, quarantine_dir or shared_dir(spark, "quarantine"))
    return split


def conform_rows_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return conform_player_records(read_table(spark, root, "api_payloads").where(F.col("source") == "api"))


def schema_evolution_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    out = None
    for table, wanted in NEW_COLUMNS.items():
        evolved, status = evolve(read_table(spark, root, table), wanted)
        written = write_version(spark, evolved, table)
        report = schema_report(spark, table, written, status)
        out = report if out is None else out.unionByName(report)
    return out


def warehouse_export_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    prepare(spark)
    tables = {name: read_table(spark, root, name) for name in WAREHOUSE_TABLES}
    return export_tables(spark, tables, folder or shared_dir(spark, "warehouse-export"))


def snapshot_publish_job(spark: SparkSession, root: str, folder: str | None = None,
                         as_of: dt.date = snap.DEFAULT_AS_OF) -> DataFrame:
    prepare(spark)
    return publish_snapshot(spark, read_table(spark, root, "stored_matches"),
                            folder or shared_dir(spark, "snapshot-publish"), as_of)


WAREHOUSE_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in WAREHOUSE_TABLES) + \
    " UNION ALL SELECT NULL AS table_name, (" + " + ".join(
        f"(SELECT count(*) FROM {t})" for t in WAREHOUSE_TABLES) + ") AS rows"

SNAPSHOT_PUBLISH_SQL = snap._annotated_sql(snap.DEFAULT_AS_OF) + f"""
SELECT
  count(*) FILTER (WHERE reason IS NULL) AS record_count,
  count(*) FILTER (WHERE reason = 'no_teams') AS dropped_no_teams,
  count(*) FILTER (WHERE reason = 'missing_source_id') AS dropped_missing_source_id,
  count(*) FILTER (WHERE reason IS NULL AND mapped IS NOT NULL) AS status_mapped,
  count(*) FILTER (WHERE reason IS NULL AND mapped IS NULL) AS status_heuristic,
  count(*) FILTER (WHERE reason IS NULL AND cts IS NOT NULL AND mdate IS NOT NULL
                   AND nstatus = 'scheduled' AND team_a_score IS NULL AND team_b_score IS NULL)
    AS date_status_anomaly,
  count(*) FILTER (WHERE reason IS NULL) AS rows_out,
  '{snap.SCHEMA_VERSION}' AS schema_version, '{snap.ID_STRATEGY}' AS id_strategy,
  ['csv', 'json', 'parquet'] AS files, true AS verified
FROM ann2
"""
