"""The nightly run over delivered order files, from the header check to the reports.

Tables below the run's ``root``:

- ``deliveries``: one batch per run, holding ``orders_raw`` (good lines),
  ``set_aside`` (refused files and malformed lines with the reason) and
  ``outcomes`` (one row per delivery). A batch counts only once it is complete.
- ``model``: one version per run that brought something, holding ``orders`` (see
  ``tiffin.plans.maintain``), ``changes`` (orders that are new, gone, updated or
  relabelled since the version before), ``totals`` behind the reports, and the
  ``aliases`` used.
- ``restaurant_master`` and ``data_tests``: replaced by each such run.
- ``orders_clean``: the published model, a plain Parquet folder that is replaced
  only when all tests are 0.
- ``reports``: the three analyst reports, one version for each of the model.

The first run builds the model; later ones only change what their deliveries touch,
unless the alias list changed. A run that stops early can simply be started again:
deliveries of a complete batch are known by their id and left out, and later steps
go on from the newest complete version. A run without news writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin import storage
from tiffin.operators import master, reports
from tiffin.operators.keys import maybe_among
from tiffin.plans import maintain, upsert
from tiffin.plans.publish import publish_checked
from tiffin.settings import DEFAULT_CONFIG, RAW_LOAD_COLUMNS, RAW_TEXT_COLUMNS, ModelConfig
from tiffin.sources import drops as drop_source


def stored_orders(spark: SparkSession, loads: DataFrame, root: str) -> DataFrame:
    """The raw table: the first ``loads``, which stay where they are, and every row delivered since."""
    loads = loads.select(*RAW_LOAD_COLUMNS)
    delivered = storage.read_batches(spark, f"{root}/deliveries", "orders_raw")
    return loads if delivered is None else loads.unionByName(delivered)


def _with_outcome(drops: DataFrame, done: DataFrame | None) -> DataFrame:
    """Each delivery as bad_header, repeat or loaded; of one name, the first usable file is loaded."""
    arrival = F.struct("received_at", "drop_id")
    checked = storage.snapshot(
        drop_source.header_report(drops)
        .select("drop_id", "file_name", "header_ok")
        .join(drops.select("drop_id", "received_at"), "drop_id")
    )
    firsts = checked.where("header_ok").groupBy("file_name").agg(F.min(arrival).alias("_first"))
    if done is not None:
        firsts = firsts.join(done.where("outcome = 'loaded'").select("file_name"), "file_name", "left_anti")
    is_first = F.coalesce(F.col("_first.drop_id") == F.col("drop_id"), F.lit(False))
    outcome = F.when(~F.col("header_ok"), "bad_header").when(is_first, "loaded").otherwise("repeat")
    return checked.join(firsts, "file_name", "left").select("drop_id", "file_name", outcome.alias("outcome"))


def _new_orders(good: DataFrame, stored: DataFrame) -> DataFrame:
    """Per delivery, the order ids that no stored row and no earlier delivery holds."""
    ids = storage.snapshot(
        good.where(F.col("raw_order_id").isNotNull())
        .groupBy("raw_order_id")
        .agg(F.min(F.struct("received_at", "drop_id")).alias("_first"))
    )
    # The delivered ids are few beside the stored rows, which this scans without moving them.
    known = maybe_among(stored.select("raw_order_id"), ids, ["raw_order_id"])
    return (
        ids.join(known, "raw_order_id", "left_anti")
        .groupBy(F.col("_first.drop_id").alias("drop_id"))
        .agg(F.count(F.lit(1)).alias("new_orders"))
    )


def add_deliveries(drops: DataFrame, stored: DataFrame, done: DataFrame | None, root: str) -> None:
    """Check and load new deliveries, and store them with their outcomes as one batch."""
    judged = storage.snapshot(_with_outcome(drops, done))
    loaded = drops.join(judged.where("outcome = 'loaded'").select("drop_id"), "drop_id", "left_semi")
    lines = storage.snapshot(drop_source.parse_lines(loaded))
    good = lines.where("good")
    counts = lines.groupBy("drop_id").agg(
        F.count_if("good").alias("rows_loaded"), F.count_if(~F.col("good")).alias("bad_lines")
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_loaded", "bad_lines", "new_orders")]
    outcomes = (
        judged.join(counts, "drop_id", "left")
        .join(_new_orders(good, stored), "drop_id", "left")
        .select("drop_id", "file_name", "outcome", *numbers)
    )
    bad_lines = lines.where(~F.col("good")).select(
        "drop_id", "file_name", "line_no", F.col("line").alias("text"), "reason"
    )
    refused = judged.where("outcome <> 'loaded'").join(drops.select("drop_id", "content"), "drop_id")
    whole_files = refused.select(
        "drop_id",
        "file_name",
        F.lit(None).cast("int").alias("line_no"),
        F.col("content").alias("text"),
        F.col("outcome").alias("reason"),
    )
    orders = good.select(
        *RAW_TEXT_COLUMNS, F.col("file_name").alias("source_file"), F.col("received_at").alias("loaded_at")
    )
    storage.add_batch(
        {"orders_raw": orders, "set_aside": bad_lines.unionByName(whole_files), "outcomes": outcomes},
        f"{root}/deliveries",
    )


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _model_version(loads: DataFrame, aliases: DataFrame, root: str, config: ModelConfig) -> str:
    """Bring the model up to date with all deliveries and return the folder of its newest version."""
    spark = loads.sparkSession
    batches = storage.stored_versions(spark, f"{root}/deliveries")
    versions = storage.stored_versions(spark, f"{root}/model")
    aliases = aliases.select("alias_key", "golden_name")
    if versions:
        last = versions[-1].path
        if _same_rows(aliases, spark.read.parquet(f"{last}/aliases")):
            pending = [f"{b.path}/orders_raw" for b in batches[int(versions[-1].note) :]]
            if not pending:
                return last
            rows = spark.read.parquet(*pending)
            with storage.reading(spark, f"{last}/orders") as orders:
                arrived = maintain.arrive(orders, upsert.loaded(rows), aliases, config)
                totals = maintain.totals_after(spark.read.parquet(f"{last}/totals"), arrived)
                parts = {"orders": maintain.brought_up_to_date(orders, arrived), "changes": maintain.changes(arrived)}
                parts |= {"totals": totals, "aliases": aliases}
                return storage.add_batch(parts, f"{root}/model", str(len(batches)))
    orders = maintain.begin(upsert.loaded(stored_orders(spark, loads, root)), aliases, config)
    parts = {"orders": orders, "totals": maintain.totals_of, "aliases": aliases}
    return storage.add_batch(parts, f"{root}/model", str(len(batches)))


def _write_outputs(version: str, stored: DataFrame, aliases: DataFrame, zones: DataFrame, root: str) -> None:
    """Name master, tests, checked publish and reports of a model version; the reports come last and complete it."""
    spark = zones.sparkSession
    storage.replace_stored(master.build_master(stored, aliases), f"{root}/restaurant_master")
    with storage.reading(spark, f"{version}/orders") as orders:
        outcome = publish_checked(maintain.in_model(orders), zones.count(), f"{root}/orders_clean", stored=True)
    storage.replace_stored(outcome.summary(spark), f"{root}/data_tests")
    found = reports.reports_from_totals(spark.read.parquet(f"{version}/totals"))
    storage.add_batch({"reports": found}, f"{root}/reports", version)


def process_deliveries(
    loads: DataFrame,
    drops: DataFrame,
    aliases: DataFrame,
    zones: DataFrame,
    root: str,
    config: ModelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load all deliveries not seen before, update what depends on them, and return each delivery's outcome."""
    spark = drops.sparkSession
    done = storage.read_batches(spark, f"{root}/deliveries", "outcomes")
    fresh = drops if done is None else drops.join(done.select("drop_id"), "drop_id", "left_anti")
    if not fresh.isEmpty():
        add_deliveries(fresh, stored_orders(spark, loads, root), done, root)
    version = _model_version(loads, aliases, root, config)
    reported = storage.stored_versions(spark, f"{root}/reports")
    if not reported or reported[-1].note != version:
        _write_outputs(version, stored_orders(spark, loads, root), aliases, zones, root)

    outcomes = storage.read_batches(spark, f"{root}/deliveries", "outcomes")
    if outcomes is None:  # nothing was ever delivered
        return spark.createDataFrame(
            [], "drop_id long, file_name string, outcome string, rows_loaded long, bad_lines long, new_orders long"
        )
    return outcomes.join(drops.select("drop_id"), "drop_id", "left_semi")
