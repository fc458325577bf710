"""Jobs that land, check and clean raw ticket rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline import storage
from deskline.functions.numbers import clean_currency
from deskline.functions.timestamps import parse_created
from deskline.operators import cleaning, quality, upsert
from deskline.operators.split import number_sides
from deskline.plans.training import clean_ticket_rows, priority_model
from deskline.schema import TICKET_FIELDS
from deskline.sources import tables, workbooks
from deskline.sources.folders import list_files, read_files

LINEAGE = ["loaded_at", "source_file", "sheet_row"]
WORKBOOK_ROWS = "workbook_ticket_rows"


def clean_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw money text with its dollar amount (0.0 when unreadable)."""
    raw = tables.tickets(spark, tables_dir).select("financial_impact").distinct()
    return raw.select("financial_impact", clean_currency(F.col("financial_impact")).alias("amount"))


def parse_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw creation text with its parsed UTC time (null when unreadable)."""
    raw = tables.tickets(spark, tables_dir).select("sys_created_on").distinct()
    return raw.select("sys_created_on", parse_created(F.col("sys_created_on")).alias("created"))


def cast_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three measures of every raw row read as numbers, failures left null."""
    raw = tables.tickets(spark, tables_dir)
    return cleaning.cast_measures(raw).select("number", "resolution_time_hours", "affected_customers",
                                              "financial_impact")


def fill_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed and cast rows with missing values filled by type."""
    raw = cleaning.conform_tickets(tables.tickets(spark, tables_dir))
    typed = cleaning.cast_measures(cleaning.parse_timestamps(raw))
    return cleaning.fill_missing(typed)


def conform_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows bound to the 18 ticket fields by name, values unchanged."""
    return cleaning.conform_tickets(tables.tickets(spark, tables_dir))


def clean_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed ticket table and write it, replacing the previous clean table."""
    path = storage.output_path(spark, "clean_tickets", tables_dir)
    clean_ticket_rows(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pick_tickets(spark: SparkSession, tables_dir: str, channel: str = "ATM Alert", n: int = 1) -> DataFrame:
    """The first ``n`` clean tickets of one channel in ticket-number order (a top-n, not a sort)."""
    clean = clean_ticket_rows(spark, tables_dir).filter(F.col("contact_type") == F.lit(channel))
    order = [F.col(f).asc_nulls_first() for f in TICKET_FIELDS]
    return (clean.orderBy(*order).limit(n)
            .select("number", "contact_type", "category", "short_description", "regulatory_risk"))


def split_train_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ticket number with its side of the seeded 80/20 split."""
    return number_sides(clean_ticket_rows(spark, tables_dir))


def ticket_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(tables.tickets(spark, tables_dir))


def quarantine_bad_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulty landed rows with their faulty fields, written beside the clean table."""
    path = storage.output_path(spark, "quarantine_tickets", tables_dir)
    quality.quarantine(tables.tickets(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cleaned_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_tickets(tables.tickets(spark, tables_dir), keep=LINEAGE)


def current_tickets(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current clean version of every ticket number (no write).

    ``columns`` limits the fields carried through the pick, so the scan reads
    and cleans only what the caller needs.
    """
    cleaned = cleaned_with_lineage(spark, tables_dir)
    if columns is not None:
        keep = ["number", *[c for c in columns if c != "number"]]
        latest = upsert.latest_per_number(cleaned.select(*keep, *LINEAGE))
        return latest.select(*keep, "loaded_at")
    return upsert.current_rows(upsert.latest_per_number(cleaned))


def upsert_clean_tickets(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the cleaned landed rows into the current-version table, keyed by number."""
    target = target or storage.output_path(spark, "current_tickets", tables_dir)
    merged = upsert.merge_batch(spark, cleaned_with_lineage(spark, tables_dir), target)
    return upsert.current_rows(merged)


def score_all_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every ticket scored by the saved model; the score table is rewritten."""
    model = priority_model(spark, tables_dir)
    scored = model.transform(current_tickets(spark, tables_dir)).select(
        "number", "state", "priority", "predicted_priority")
    path = storage.output_path(spark, "ticket_scores", tables_dir)
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CLOSED_STATES = ["Resolved", "Closed"]


def resolution_hours_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution hours of resolved or closed tickets (current versions) per priority.

    The figures a desk compares with its per-priority service-level targets:
    closed tickets, mean and longest resolution hours, and how many took more
    than a day.  States compare exactly, as cleaned.
    """
    current = current_tickets(spark, tables_dir, ["priority", "state", "resolution_time_hours"])
    closed = current.filter(F.col("state").isin(CLOSED_STATES))
    return closed.groupBy("priority").agg(
        F.count("*").alias("n_closed"),
        F.avg("resolution_time_hours").alias("mean_hours"),
        F.max("resolution_time_hours").alias("max_hours"),
        F.sum(F.when(F.col("resolution_time_hours") > 24, 1).otherwise(0)).cast("bigint").alias("n_over_24h"),
    )


def dedupe_ticket_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct numbers per exact description (partial aggregates absorb hot texts)."""
    clean = clean_ticket_rows(spark, tables_dir)
    return clean.groupBy("short_description").agg(
        F.count("*").alias("n_rows"), F.countDistinct("number").alias("n_numbers"))


def approx_distinct_ticket_texts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct descriptions, per category and overall."""
    clean = clean_ticket_rows(spark, tables_dir)
    return clean.rollup("category").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("short_description", rsd).cast("double").alias("distinct_texts"))


def workbook_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbooks.workbook_inventory(tables.ticket_workbooks(spark, tables_dir))


def read_workbooks(spark: SparkSession, tables_dir: str, raw_table: str | None = None) -> DataFrame:
    """Land every workbook as raw ticket rows and append them to the raw ticket table.

    Versions of a workbook that have landed before are not appended again, so a rerun
    over the same uploads adds nothing; a workbook changed under its path lands anew.
    """
    uploaded = tables.ticket_workbooks(spark, tables_dir)
    landed = storage.cut_lineage(workbooks.land_workbooks(uploaded))
    raw_table = raw_table or storage.output_path(spark, WORKBOOK_ROWS, tables_dir)
    fresh = landed.join(workbooks.uploads(uploaded), "source_file")
    existing = storage.try_read_parquet(spark, raw_table)
    if existing is not None:
        fresh = fresh.join(existing.select("source_file", "version").distinct(), ["source_file", "version"], "left_anti")
    fresh.select(*landed.columns, "loaded_at", "version").write.mode("append").parquet(raw_table)
    return landed


def consolidate_ticket_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean table with the current version of every ticket, from daily exports and branch workbooks.

    Of all rows of a number the latest loaded counts, then the greatest
    source file and sheet row; a workbook row is loaded when its file was
    uploaded, and only the present version of each workbook counts.  Workbook
    rows without a number name no ticket and are written to a rejects table.
    Both tables are replaced by every run.
    """
    read_workbooks(spark, tables_dir)
    present = workbooks.uploads(tables.ticket_workbooks(spark, tables_dir)).select("source_file", "version")
    landed = (spark.read.parquet(storage.output_path(spark, WORKBOOK_ROWS, tables_dir))
              .join(present, ["source_file", "version"], "left_semi").drop("version"))
    (landed.filter(F.col("number").isNull())
     .write.mode("overwrite").parquet(storage.output_path(spark, "workbook_rejects", tables_dir)))
    raw = tables.tickets(spark, tables_dir).unionByName(landed.filter(F.col("number").isNotNull()))
    latest = upsert.latest_per_number(cleaning.clean_tickets(raw, keep=LINEAGE))
    path = storage.output_path(spark, "consolidated_tickets", tables_dir)
    latest.select(*TICKET_FIELDS, "loaded_at", "source_file").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FILE_BUCKETS = 64


def land_workbook_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Bring the raw rows at ``target`` in line with the workbooks below ``folder``, and return them.

    Only workbooks whose content is new are decoded.  Rows lie in buckets of files; a run
    overwrites those in which a file was added, changed or withdrawn.
    """
    def bucket(path: str) -> Column:
        return F.pmod(F.xxhash64(path), F.lit(FILE_BUCKETS)).cast("int").alias("bucket")

    key = ["source_file", "version"]
    files = list_files(spark, folder).where(F.col("path").endswith(".xlsx"))
    present = storage.cut_lineage(read_files(files, folder).select(F.col("path").alias("source_file"),
                                                                   F.xxhash64("content").alias("version")))
    stored = storage.try_read_parquet(spark, target)
    known = present.limit(0) if stored is None else stored.where("sheet_row = 0").select(key)
    new = storage.cut_lineage(present.join(known, key, "left_anti"))
    outdated = known.join(present, key, "left_anti")
    buckets = [r.bucket for r in new.union(outdated).select(bucket("source_file")).distinct().collect()]
    if buckets or stored is None:
        fresh = workbooks.land_readable_workbooks(read_files(new.select(F.col("source_file").alias("path")), folder))
        rows = fresh.join(new, "source_file").withColumn("bucket", bucket("source_file"))
        if stored is not None:
            rows = rows.unionByName(stored.where(F.col("bucket").isin(buckets)).join(present, key, "left_semi"))
        # A row without file for each bucket: overwriting cannot leave one empty.
        rows = rows.unionByName(spark.createDataFrame([(b,) for b in buckets], "bucket int"), allowMissingColumns=True)
        (storage.cut_lineage(rows).repartition("bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target))
        stored = spark.read.schema(rows.schema).parquet(target)
    return stored.where("source_file is not null").drop("bucket", "version")


def clean_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The clean tickets of all workbooks (``.xlsx``) below a folder, with file and sheet row.

    Writes them as a table for training.  Rows without a number name no ticket; they go to a
    rejects table, as do the names of files that cannot be read.
    """
    landed = land_workbook_folder(spark, folder, storage.output_path(spark, WORKBOOK_ROWS, folder))
    is_ticket = F.col("number").isNotNull()
    (landed.where(~is_ticket & ((F.col("sheet_row") > 0) | F.col("error").isNotNull()))
     .write.mode("overwrite").parquet(storage.output_path(spark, "workbook_rejects", folder)))
    path = storage.output_path(spark, "clean_tickets", folder)
    (cleaning.clean_tickets(landed.where(is_ticket), keep=["source_file", "sheet_row"])
     .select("source_file", "sheet_row", *TICKET_FIELDS).write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)
