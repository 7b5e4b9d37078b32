"""Tenant store jobs: normalise the landed log into the store, read, delete, export,
report on it, and merge uploaded batches into it.

The landed log is brought into a store once for each state of its files, in the shared
work folder (``spark.checkpoint.dir``). Jobs that report on the store read that one. Jobs that
change it start from it and write to a folder of their own, so runs never interfere with each other.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import ingest, tenants
from funnelkit.operators.events import distinct_events, normalize_store_events as normalize
from funnelkit.operators.funnel import funnel_summary
from funnelkit.operators.rollup import user_rollup
from funnelkit.plans.common import EVENT_COLUMNS
from funnelkit.plans.funnel import EVENTS_SQL
from funnelkit.schema import DIMENSIONS
from funnelkit.session import run_dir, work_dir
from funnelkit.sources import files, uploads
from funnelkit.sources.store import APPEND, TenantStore, organize
from funnelkit.sources.tables import read_table, table_path

NORMALIZED_COLUMNS = (
    "event_id",
    "company_id",
    "user_id",
    "event_name",
    "event_timestamp",
    *DIMENSIONS,
    "revenue",
)

NORMALIZED_SQL = (
    EVENTS_SQL
    + """,
n AS (
  SELECT event_id, company_id, user_id, lower(event_name) AS event_name,
    date_trunc('second', event_timestamp) AS event_timestamp,
    coalesce(traffic_source, 'unknown') AS traffic_source, coalesce(device, 'unknown') AS device,
    coalesce(country, 'unknown') AS country,
    coalesce(CASE WHEN isnan(revenue) THEN 0 ELSE revenue END, 0) AS revenue,
    CASE WHEN event_timestamp IS NULL THEN 'null_timestamp'
         WHEN coalesce(lower(event_name) NOT IN ('visit', 'signup', 'activation', 'purchase'), true)
           THEN 'invalid_event_name' END AS reason
  FROM e
),
k AS (SELECT * FROM n WHERE reason IS NULL)"""
)

NORMALIZE_STORE_EVENTS_SQL = (
    "WITH"
    + NORMALIZED_SQL
    + """
SELECT event_id, company_id, user_id, event_name, event_timestamp, traffic_source, device, country, revenue,
  reason IS NULL AS kept, reason
FROM n"""
)

TENANT_FUNNEL_SUMMARY_SQL = (
    "WITH"
    + NORMALIZED_SQL
    + """,
u AS (
  SELECT company_id, user_id, bool_or(event_name = 'visit') AS visited, bool_or(event_name = 'signup') AS signed_up,
    bool_or(event_name = 'activation') AS activated, bool_or(event_name = 'purchase') AS purchased,
    sum(revenue::DECIMAL(38,6)) AS revenue
  FROM k GROUP BY ALL
),
s AS (
  SELECT company_id, count_if(visited)::BIGINT AS v, count_if(signed_up)::BIGINT AS sg,
    count_if(activated)::BIGINT AS a, count_if(purchased)::BIGINT AS p, sum(revenue)::DOUBLE AS total_revenue
  FROM u GROUP BY company_id
)
SELECT s.company_id, c.company_name, v AS visit_count, sg AS signup_count, a AS activation_count,
  p AS purchase_count, total_revenue,
  round(sg * 100.0 / nullif(v, 0), 2)::DOUBLE AS visit_to_signup_rate,
  round(a * 100.0 / nullif(sg, 0), 2)::DOUBLE AS signup_to_activation_rate,
  round(p * 100.0 / nullif(a, 0), 2)::DOUBLE AS activation_to_purchase_rate,
  round(p * 100.0 / nullif(v, 0), 2)::DOUBLE AS overall_conversion_rate
FROM s JOIN companies c USING (company_id)"""
)

TENANT_STATS_SQL = (
    "WITH"
    + NORMALIZED_SQL
    + """,
s AS (SELECT company_id, count(DISTINCT user_id) AS users, count(*) AS events FROM k GROUP BY company_id)
SELECT c.company_id, c.company_name, c.created_at, c.updated_at, coalesce(s.users, 0)::BIGINT AS users,
  coalesce(s.events, 0)::BIGINT AS events
FROM companies c LEFT JOIN s USING (company_id)"""
)

LOAD_TENANT_EVENTS_SQL = (
    "WITH"
    + NORMALIZED_SQL
    + """
SELECT user_id, event_name, event_timestamp, traffic_source, device, country, revenue
FROM k WHERE company_id = (SELECT min(company_id) FROM companies)"""
)

DELETE_TENANT_SQL = (
    "WITH"
    + NORMALIZED_SQL
    + """,
s AS (SELECT company_id, count(*) AS events FROM k GROUP BY company_id)
SELECT c.company_id, c.company_name, coalesce(s.events, 0)::BIGINT AS events
FROM companies c LEFT JOIN s USING (company_id)
WHERE c.company_id <> (SELECT min(company_id) FROM companies)"""
)

# The stored events: kept rows of the normalised log, one per event id.
STORED_EVENTS_SQL = (
    "WITH"
    + NORMALIZED_SQL
    + """
SELECT event_id, company_id, user_id, event_name, event_timestamp, traffic_source, device, country, revenue FROM k"""
)

# Exporting to CSV and reading back gives the stored events unchanged.
EXPORT_EVENTS_CSV_SQL = STORED_EVENTS_SQL


def build_store(spark: SparkSession, base_dir: str, root: str) -> TenantStore:
    """Create a store at ``root`` from the landed log: kept rows by tenant, quarantined
    rows with their reason apart, and the registry from ``companies``.

    The log is range-partitioned by tenant and event id once; re-delivery
    removal and both writes reuse that partitioning (no second shuffle).
    """
    store = TenantStore(spark, root)
    landed = organize(read_table(spark, base_dir, "funnel_events"))
    normalized = normalize(distinct_events(landed, EVENT_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    kept = normalized.where("kept").withColumn("source", F.lit("landed"))
    store.write_quarantine(normalized.where(~F.col("kept")), organized=True)
    store.register(read_table(spark, base_dir, "companies"))
    parts = kept.groupBy("company_id").agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    store.add(kept, parts.withColumns({"kind": F.lit(APPEND), "seq": F.lit(0), "source": F.lit("landed")}), organized=True)
    normalized.unpersist()
    return store


def _fresh_store(spark: SparkSession, base_dir: str, job: str) -> TenantStore:
    return build_store(spark, base_dir, run_dir(spark, job))


def landed_store(spark: SparkSession, base_dir: str) -> TenantStore:
    """The store of the landed log as its files are now, built if no job has done so yet."""
    files = spark.read.format("binaryFile").load([table_path(base_dir, t) for t in ("funnel_events", "companies")])
    # Only names, sizes and times are read, not the files.
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("x"), F.count("*").alias("n")).first()
    root = f"{work_dir(spark)}/landed_store/{state.n}{state.x:+x}"
    store = TenantStore(spark, root)
    return build_store(spark, base_dir, root) if store.log().where(F.col("source") == "landed").isEmpty() else store


def _first_tenant_name(spark: SparkSession, base_dir: str) -> str:
    """The tenant registered first (smallest id): the one tenant the single-tenant jobs act on."""
    row = read_table(spark, base_dir, "companies").orderBy("company_id").select("company_name").first()
    if row is None:
        raise ValueError("no registered tenants")
    return row[0]


def normalize_store_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed log in stored form, one row per event, with ``kept`` and the quarantine reason.

    Kept rows are written to the store by tenant and quarantined rows apart;
    the result is read back from both.
    """
    store = _fresh_store(spark, base_dir, "normalize")
    kept = store.events().select(*NORMALIZED_COLUMNS, F.lit(True).alias("kept"), F.lit(None).cast("string").alias("reason"))
    quarantined = store.quarantine().select(*NORMALIZED_COLUMNS, "kept", "reason")
    return kept.unionByName(quarantined)


def tenant_funnel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The funnel summary row of every stored tenant, from the store in one pass."""
    store = landed_store(spark, base_dir)
    users = user_rollup(store.events(), ("company_id",))
    summary = funnel_summary(users, ("company_id",))
    return summary.join(store.tenants().select("company_id", "company_name"), "company_id").select(
        "company_id", "company_name", *[c for c in summary.columns if c != "company_id"]
    )


def load_tenant_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first registered tenant's stored events in the canonical seven columns."""
    store = landed_store(spark, base_dir)
    return store.tenant_events(_first_tenant_name(spark, base_dir))


def delete_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete the first registered tenant; returns the remaining registry with stored event counts."""
    store = _fresh_store(spark, base_dir, "delete_tenant")
    store.drop_tenant(_first_tenant_name(spark, base_dir))
    return store.tenant_stats().select("company_id", "company_name", "events")


def tenant_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered tenant: times and stored distinct users and events."""
    return landed_store(spark, base_dir).tenant_stats()


def store_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for the store: tenants, events, distinct user keys and stored size."""
    return landed_store(spark, base_dir).stats()


def export_events_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the stored log as CSV and read it back with the stored types."""
    store = landed_store(spark, base_dir)
    out = run_dir(spark, "export_csv")
    rows = store.events().select(*NORMALIZED_COLUMNS)
    files.write_csv(rows, out)
    return files.read_csv(spark, out, rows.schema)


def _uploads(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "upload_batches"), read_table(spark, base_dir, "upload_lines")


def read_upload_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every upload line parsed into named fields by its batch's format and header."""
    batches, lines = _uploads(spark, base_dir)
    return uploads.record_fields(uploads.parse_records(batches, lines))


def detect_column_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch, the source column suggested (or given) for each canonical column."""
    batches, lines = _uploads(spark, base_dir)
    records = uploads.parse_records(batches, lines)
    mapping = uploads.column_mapping(batches, uploads.batch_columns(batches, records))
    return uploads.mapping_rows(mapping)


def validate_upload_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch and check: pass or fail and the offending record count."""
    batches, lines = _uploads(spark, base_dir)
    plan = ingest.upload_plan(batches, lines, cache=False)
    return uploads.validation_report(plan["checks"])


def parse_event_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded record's timestamp text and its parsed value."""
    batches, lines = _uploads(spark, base_dir)
    plan = ingest.upload_plan(batches, lines, cache=False)
    return plan["canon"].where(F.col("mapped_event_timestamp")).select(
        "batch_id", "line_no", F.col("raw_event_timestamp").alias("raw"), F.col("parsed_timestamp").alias("parsed")
    )


def prepare_upload_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical typed events of every batch that passes validation."""
    batches, lines = _uploads(spark, base_dir)
    plan = ingest.upload_plan(batches, lines, cache=False)
    valid = plan["status"].where(F.col("status") == "saved").select("batch_id")
    return uploads.prepared_events(plan["canon"].join(valid, "batch_id", "left_semi"))


def _ingested(spark: SparkSession, base_dir: str, job: str):
    store = TenantStore(spark, run_dir(spark, job), landed_store(spark, base_dir))
    batches, lines = _uploads(spark, base_dir)
    report = ingest.ingest_uploads(store, batches, lines)
    return store, report


def ingest_upload_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the upload job over every batch; one outcome row per batch."""
    return _ingested(spark, base_dir, "ingest")[1]


def merged_event_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after the landed log and every accepted batch are merged, tenant by name."""
    store, _ = _ingested(spark, base_dir, "merged_store")
    names = store.tenants().select("company_id", F.col("company_name").alias("tenant"))
    return store.events().join(names, "company_id").select(
        "tenant", "event_id", "user_id", "event_name", "event_timestamp", *DIMENSIONS, "revenue"
    )


def tenant_registry_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenant registry after every accepted batch registered or touched its tenant."""
    store, _ = _ingested(spark, base_dir, "registry")
    return store.registry()


def consolidate_tenants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenants after all uploads, with double registrations folded into one."""
    store, _ = _ingested(spark, base_dir, "consolidate")
    tenants.consolidate_tenants(store)
    return tenants.consolidation_report(store)


def version_tenant_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline numbers of every version that the uploads made of each tenant's store."""
    store, _ = _ingested(spark, base_dir, "versions")
    return tenants.tenant_versions(store)
