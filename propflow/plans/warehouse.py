"""The load jobs: files to staging, staging to warehouse, and the daily refresh.

Each table is written as a new version and switched only after it is
complete (see ``propflow.sources.tables``), so a failed or stopped run
leaves every table at its last good version and a rerun from the start
produces the same tables.  Dimensions are always replaced, never appended.
The fact is checked for key violations before it is switched in.
"""

from __future__ import annotations

import hashlib
import traceback
from pathlib import Path
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow import schemas
from propflow.operators.quality import conform
from propflow.plans import checks, dimensions, facts, marts, staging
from propflow.session import checkpoint_dir, tune_session
from propflow.sources.feeds import read_delivered, read_feed
from propflow.sources.tables import LoadLog, Store, now_ntz

STAGING_TABLES = ["stg_listings", "stg_transactions", "stg_agents", "stg_currency"]

FACT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in [
        ("fact_id", T.LongType()), ("property_key", T.LongType()), ("agent_key", T.LongType()),
        ("date_key", T.IntegerType()), ("listing_date_key", T.IntegerType()),
        ("currency_key", T.LongType()), ("location_key", T.LongType()),
        ("property_id", T.LongType()), ("transaction_id", T.LongType()), ("agent_id", T.LongType()),
        ("sale_price_local", T.DoubleType()), ("sale_price_usd", T.DoubleType()),
        ("commission_pct", T.DoubleType()), ("commission_amount", T.DoubleType()),
        ("days_on_market", T.IntegerType()), ("size_sqm", T.DoubleType()),
        ("price_per_sqm_local", T.DoubleType()), ("price_per_sqm_usd", T.DoubleType()),
        ("transaction_type", T.StringType()), ("payment_method", T.StringType()),
        ("buyer_nationality", T.StringType()), ("country_code", T.StringType()),
        ("currency_code", T.StringType()), ("dwh_insert_date", T.TimestampNTZType()),
        ("stg_id", T.LongType()), ("txn_year", T.IntegerType()), ("country_part", T.StringType()),
    ]])

FACT_PARTITIONS = ["txn_year", "country_part"]


class LoadFailed(RuntimeError):
    pass


class Warehouse:
    """The staging and warehouse tables of one deployment, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)
        self.log = LoadLog(self.store)

    def table(self, name: str) -> DataFrame:
        if name == "fact_sales":
            return self.store.read(name, FACT_SCHEMA)
        return self.store.read(name)

    def fact(self) -> DataFrame:
        """The fact with its declared columns plus the ``stg_id`` lineage column."""
        return self.table("fact_sales").select(*schemas.FACT_COLUMNS, "stg_id")


def _error_text(exc: BaseException) -> str:
    text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
    return text[:4000] or type(exc).__name__


def _logged(wh: Warehouse, package: str, table: str, work: Callable[[], int]) -> tuple[int, bool, str | None]:
    """Run ``work`` between a RUNNING and a SUCCESS or FAILED log row."""
    start = now_ntz()
    wh.log.append(package, table, start, None, None, "RUNNING")
    try:
        rows = work()
    except Exception as exc:  # the failure is recorded and reported to the caller
        err = _error_text(exc)
        log_id = wh.log.append(package, table, start, now_ntz(), None, "FAILED", err)
        return log_id, False, err
    log_id = wh.log.append(package, table, start, now_ntz(), rows, "SUCCESS")
    return log_id, True, None


def _first_log_id(wh: Warehouse) -> int:
    return wh.log.next_id()


def ensure_staging_tables(wh: Warehouse) -> None:
    wh.store.ensure_empty("stg_listings", schemas.STG_LISTINGS)
    wh.store.ensure_empty("stg_transactions", schemas.STG_TRANSACTIONS)
    wh.store.ensure_empty("stg_agents", schemas.STG_AGENTS)
    wh.store.ensure_empty("stg_currency", schemas.STG_CURRENCY)


def ensure_warehouse_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create the dimension and fact tables, empty, where they are absent."""
    wh.store.ensure_empty("dim_date", dimensions.build_dim_date(spark).schema)
    wh.store.ensure_empty("dim_property", schemas.DIM_PROPERTY)
    wh.store.ensure_empty("dim_agent", schemas.DIM_AGENT)
    wh.store.ensure_empty("dim_location", schemas.DIM_LOCATION)
    wh.store.ensure_empty("dim_currency", schemas.DIM_CURRENCY)
    wh.store.ensure_empty("fact_sales", FACT_SCHEMA)


def _run_staging(wh: Warehouse, steps: dict[str, Callable[[], int]]) -> tuple[list[int], bool]:
    """Run independent staging steps at once as one logged run; a failed one leaves the others in place."""
    tune_session(wh.spark)
    first = _first_log_id(wh)
    ensure_staging_tables(wh)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        results = list(pool.map(lambda step: _logged(wh, "load_staging", *step), steps.items()))
    return list(range(first, _first_log_id(wh))), all(success for _, success, _ in results)


def _stage_agents(wh: Warehouse, lines: DataFrame, run_ts) -> int:
    path, rows = wh.store.write_version("stg_agents", staging.stage_agents(lines, run_ts))
    wh.store.replace("stg_agent_quarantine", staging.agent_line_quarantine(lines))
    wh.store.commit("stg_agents", path, rows)
    return rows


def load_staging(spark: SparkSession, source_dir: str, wh: Warehouse, run_ts=None) -> tuple[list[int], bool]:
    """Refresh the four staging tables from the feeds as one logged run.

    Returns the appended log ids and whether every table succeeded.
    """
    run_ts, store = run_ts or now_ntz(), wh.store

    def feed(name: str) -> DataFrame:
        return read_feed(spark, source_dir, name)

    return _run_staging(wh, {
        "stg_listings": lambda: store.replace("stg_listings", staging.stage_listings(feed("listing_feed"), run_ts)),
        "stg_transactions": lambda: store.replace("stg_transactions", staging.stage_deals(feed("deal_feed"), run_ts)),
        "stg_agents": lambda: _stage_agents(wh, feed("agent_lines"), run_ts),
        "stg_currency": lambda: store.replace("stg_currency", staging.stage_rates(feed("rate_feed")))})


def load_delivered_files(spark: SparkSession, folder: str, wh: Warehouse, run_ts=None) -> tuple[list[int], bool]:
    """Refresh the staging tables from the delivered files themselves, as one logged run.

    Malformed listing and transaction lines go to ``stg_listing_quarantine`` and
    ``stg_transaction_quarantine``, malformed agent lines to ``stg_agent_quarantine``.  A staged
    field over 50 characters fails its table, which keeps its last version.
    """
    run_ts, store = run_ts or now_ntz(), wh.store

    def landed(name: str) -> DataFrame:
        """The feed's lines as one table, so that its many small files are opened once."""
        store.replace(f"landed_{name}", read_delivered(spark, folder, name))
        return wh.table(f"landed_{name}")

    def stage(name: str, table: str, quarantine: str, columns: list[str], plan: Callable[..., DataFrame]) -> int:
        lines = landed(name)
        path, rows = store.write_version(table, plan(staging.feed_of_lines(lines, columns), run_ts))
        store.replace(quarantine, staging.malformed_lines(lines, ",", len(columns)))
        store.commit(table, path, rows)
        return rows

    return _run_staging(wh, {
        "stg_listings": lambda: stage("listing_feed", "stg_listings", "stg_listing_quarantine",
                                      schemas.LISTING_COLUMNS, staging.stage_listings),
        "stg_transactions": lambda: stage("deal_feed", "stg_transactions", "stg_transaction_quarantine",
                                          schemas.DEAL_COLUMNS, staging.stage_deals),
        "stg_agents": lambda: _stage_agents(wh, landed("agent_lines"), run_ts),
        "stg_currency": lambda: store.replace("stg_currency", staging.stage_rates(read_delivered(spark, folder, "rate_feed")))})


def delivered_lines(wh: Warehouse) -> DataFrame:
    """Every delivered line as last staged: source_file, table_name, outcome and fields."""
    out = []
    for table, quarantine, columns, separator in (
            ("stg_listings", "stg_listing_quarantine", schemas.LISTING_COLUMNS, ","),
            ("stg_transactions", "stg_transaction_quarantine", schemas.DEAL_COLUMNS, ","),
            ("stg_agents", "stg_agent_quarantine", schemas.AGENT_COLUMNS, "|")):
        fields = F.transform(F.split("line", f"\\Q{separator}\\E", -1), lambda f: F.nullif(f, F.lit("")))
        out += [wh.table(table).select("source_file", F.lit(table).alias("table_name"), F.lit("staged").alias("outcome"),
                                       F.array(*columns).alias("fields")),
                wh.table(quarantine).select("source_file", F.lit(table).alias("table_name"), F.col("reason").alias("outcome"),
                                            fields.alias("fields"))]
    return reduce(DataFrame.unionByName, out)


def _dimension_steps(spark: SparkSession, source_dir: str, wh: Warehouse, run_ts) -> dict[str, Callable[[], int]]:
    """The work that builds and stores each dimension from the staging tables."""
    store = wh.store
    defaults = {"is_active": True, "dwh_insert_date": run_ts, "dwh_update_date": run_ts}

    def dim_date() -> int:
        return store.replace("dim_date", dimensions.build_dim_date(spark))

    def dim_property() -> int:
        # Stored lines keep all their columns, so those that no dimension uses go first.
        lines = wh.table("stg_listings").drop("price_local", "currency_code", "load_date", "line_no", "landed_at")
        tagged = dimensions.tag_listing_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dim = conform(dimensions.build_dim_property(tagged, run_ts), schemas.DIM_PROPERTY, "dim_property", defaults)
            path, rows = store.write_version("dim_property", dim)
            store.replace("property_rejects", dimensions.property_rejects(tagged))
            store.commit("dim_property", path, rows)
        finally:
            tagged.unpersist()
        return rows

    def dim_agent() -> int:
        dim = dimensions.build_dim_agent(wh.table("stg_agents"), run_ts)
        return store.replace("dim_agent", conform(dim, schemas.DIM_AGENT, "dim_agent", defaults))

    def dim_location() -> int:
        dim = dimensions.build_dim_location(wh.table("stg_listings"), run_ts)
        return store.replace("dim_location", conform(dim, schemas.DIM_LOCATION, "dim_location", defaults))

    def dim_currency() -> int:
        currency_ref = read_feed(spark, source_dir, "currency_ref")
        dim = dimensions.build_dim_currency(wh.table("stg_currency"), currency_ref, run_ts)
        return store.replace("dim_currency", conform(dim, schemas.DIM_CURRENCY, "dim_currency", defaults))

    return {"dim_date": dim_date, "dim_property": dim_property, "dim_agent": dim_agent,
            "dim_location": dim_location, "dim_currency": dim_currency}


def load_warehouse(spark: SparkSession, source_dir: str, wh: Warehouse, run_ts=None) -> tuple[list[int], bool, str | None]:
    """Load the dimensions, the converted fact and its checks; stop at the first failure.

    The mart views are renewed with the fact.
    """
    tune_session(spark)
    run_ts = run_ts or now_ntz()
    first = _first_log_id(wh)
    store = wh.store
    ensure_warehouse_tables(spark, wh)

    def fact_sales() -> int:
        tagged = facts.tag_deals(wh.table("stg_transactions"), wh.table("stg_listings"),
                                 wh.table("dim_property"), wh.table("dim_location"))
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fact = facts.build_fact_sales(tagged, wh.table("dim_agent"), run_ts, {
                "txn_year": F.year("transaction_date"),
                "country_part": F.coalesce(F.nullif(F.regexp_replace("country_code", "[^A-Za-z0-9]", "_"),
                                                    F.lit("")), F.lit("_")),
            })
            fact = facts.convert_fact_to_usd(fact, wh.table("dim_currency"))
            path, rows = store.write_version("fact_sales", fact, FACT_PARTITIONS,
                                             ["date_key", "property_key", "agent_key"], rebalance=False)
            rej_path, rej_rows = store.write_version("fact_rejects", facts.fact_rejects(tagged))
        finally:
            tagged.unpersist()
        new_fact = spark.read.schema(FACT_SCHEMA).parquet(path)
        result = checks.check_warehouse_keys(
            wh.table("dim_date"), wh.table("dim_property"), wh.table("dim_agent"),
            wh.table("dim_location"), wh.table("dim_currency"), new_fact)
        # Twelve rows: collected once, then stored from the collected rows.
        checked = result.collect()
        bad = [(r["check_name"], r["violations"]) for r in checked if r["violations"]]
        store.replace("key_checks", spark.createDataFrame(checked, result.schema))
        if bad:
            raise LoadFailed(f"fact_sales failed key checks: {bad}")
        store.commit("fact_rejects", rej_path, rej_rows)
        store.commit("fact_sales", path, rows)
        marts.publish(spark, store)
        return rows

    steps = [*_dimension_steps(spark, source_dir, wh, run_ts).items(), ("fact_sales", fact_sales)]
    for table, work in steps:
        _, success, err = _logged(wh, "load_warehouse", table, work)
        if not success:
            return list(range(first, _first_log_id(wh))), False, f"{table}: {err}"
    return list(range(first, _first_log_id(wh))), True, None


def daily_refresh(spark: SparkSession, source_dir: str, wh: Warehouse) -> tuple[list[int], bool]:
    """Staging, then the warehouse with its marts; later steps skipped after a failure.

    Every step rewrites whole tables as new versions, so a stopped run is
    repaired by running again from the start.
    """
    start = now_ntz()
    first = _first_log_id(wh)
    _, ok = load_staging(spark, source_dir, wh)
    error = None if ok else "load_staging failed"
    if ok:
        wh.store.fs.create_text(wh.store.marker("staged"), "ok")
    if ok:
        _, ok, err = load_warehouse(spark, source_dir, wh)
        error = None if ok else f"load_warehouse failed ({err})"
    wh.log.append("daily_refresh", "all", start, now_ntz(), None,
                  "SUCCESS" if ok else "FAILED", error)
    if ok:
        wh.store.fs.create_text(wh.store.marker("loaded"), "ok")
        _LOADED[wh.store.root] = (True, None)
    return list(range(first, _first_log_id(wh))), ok


# ----------------------------------------------------------------------------
# A warehouse per feed folder, loaded once and then shared by every query.


def _code_version() -> str:
    """A digest of this library's source, so a changed library never reuses old tables."""
    root = Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    parts = [source_dir.rstrip("/"), _code_version()]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in schemas.FEEDS:
        p = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            st = fs.getContentSummary(p)
            parts.append(f"{name}:{st.getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


_LOADED: dict[str, tuple[bool, str | None]] = {}


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    return f"{checkpoint_dir(spark)}/propflow-warehouse/{_fingerprint(spark, source_dir)}"


def warehouse_for(spark: SparkSession, source_dir: str, need: str = "warehouse") -> Warehouse:
    """The warehouse built from ``source_dir``, loaded once if not yet loaded.

    ``need`` is 'staging' when only staging tables are read: then only the
    staging load runs.  Otherwise the daily refresh runs.  A failed load
    raises ``LoadFailed`` with the logged error.
    """
    tune_session(spark)
    root = warehouse_root(spark, source_dir)
    wh = Warehouse(spark, root)
    loaded = wh.store.marker("loaded")
    staged = wh.store.marker("staged")
    if need == "staging":
        if wh.store.fs.exists(loaded) or wh.store.fs.exists(staged):
            return wh
        if root in _LOADED:  # a refresh that failed before all lines were staged
            raise LoadFailed(_LOADED[root][1] or "the staging load failed")
        ids, ok = load_staging(spark, source_dir, wh)
        if not ok:
            raise LoadFailed(_failures(wh, ids))
        wh.store.fs.create_text(staged, "ok")
        return wh
    if root not in _LOADED:
        if wh.store.fs.exists(loaded):
            _LOADED[root] = (True, None)
        else:
            ids, ok = daily_refresh(spark, source_dir, wh)
            if not ok:
                _LOADED[root] = (False, _failures(wh, ids))
    ok, err = _LOADED[root]
    if not ok:
        raise LoadFailed(err or "the load failed")
    return wh


def _failures(wh: Warehouse, ids: list[int]) -> str:
    failed = wh.log.rows(ids).filter(F.col("status") == "FAILED").collect()
    return "; ".join(f"{r['table_name']}: {r['error_message']}" for r in failed) or "the load failed"


def dimension_for(spark: SparkSession, source_dir: str, name: str) -> Warehouse:
    """The warehouse with dimension ``name`` loaded; other tables are not needed for it.

    A loaded warehouse serves as it is.  Otherwise only this dimension is built, so a
    failure of another table doesn't matter.
    """
    wh = warehouse_for(spark, source_dir, "staging")
    built = wh.store.marker(f"built-{name}")
    if not (wh.store.fs.exists(wh.store.marker("loaded")) or wh.store.fs.exists(built)):
        _, ok, error = _logged(wh, "load_warehouse", name, _dimension_steps(spark, source_dir, wh, now_ntz())[name])
        if not ok:
            raise LoadFailed(f"{name}: {error}")
        wh.store.fs.create_text(built, "ok")
    return wh
