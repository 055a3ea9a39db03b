"""Jobs that read delivered files, write CSV or Parquet, or run multi-step plans.

Writes go to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiffin import storage
from tiffin.jobs.orders import clean_model, stored_master
from tiffin.operators import assistant as A
from tiffin.operators import reports
from tiffin.plans import answers, distinct_counts, history, maintain, nightly, publish, rebuild, replay, restate, upsert
from tiffin.settings import RAW_TEXT_COLUMNS
from tiffin.sources import csvfiles, tables
from tiffin.sources import drops as drop_source


def load_order_drops(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Parse every delivery; set malformed lines aside; append good lines to the stored raw table.

    Each run adds one batch to ``target``, whole or not at all, with the parts
    ``orders_raw``, ``quarantine`` and ``loads`` (numbers of rows loaded and set
    aside); read them with ``storage.read_batches``.
    """
    root = target or storage.table_folder(spark, "order_drops")
    seen = Observation()  # counts rows while they are written
    counts = {"rows_loaded": F.count_if("good"), "rows_set_aside": F.count_if(~F.col("good"))}
    parsed = drop_source.parse_lines(tables.order_drops(spark, base))
    lines = storage.snapshot(parsed.observe(seen, *(c.alias(name) for name, c in counts.items())))
    good = lines.where("good")
    parts = {
        "orders_raw": good.select(
            *RAW_TEXT_COLUMNS, F.col("file_name").alias("source_file"), F.col("received_at").alias("loaded_at")
        ),
        "quarantine": lines.where(~F.col("good")).select("drop_id", "file_name", "line_no", "line", "reason"),
        "loads": spark.range(1).select(
            F.current_timestamp().alias("loaded_at"), *(F.lit(seen.get[name]).cast("long").alias(name) for name in counts)
        ),
    }
    storage.add_batch(parts, root)
    return good.select("drop_id", "line_no", *RAW_TEXT_COLUMNS)


def validate_drop_headers(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: whether the header holds the seven order columns, whether they are reordered, extra columns, data lines and malformed lines."""
    return drop_source.header_report(tables.order_drops(spark, base))


def names_missing_from_master(spark: SparkSession, base: str) -> DataFrame:
    """Restaurant spellings in delivered files that the stored name master does not know, with their line counts."""
    loaded = drop_source.load_drops(tables.order_drops(spark, base))
    known = stored_master(spark, base).select("source_name")
    unknown = loaded.where(F.col("raw_restaurant_name").isNotNull()).join(
        known, F.col("raw_restaurant_name") == F.col("source_name"), "left_anti"
    )
    return unknown.groupBy(F.col("raw_restaurant_name").alias("restaurant_name")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def upsert_clean_orders(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge deliveries into the model and replace the stored model; returns it read back."""
    merged = upsert.merged_model(
        tables.order_loads(spark, base), tables.order_drops(spark, base), tables.name_aliases(spark, base)
    )
    return storage.replace_stored(merged, target or storage.table_folder(spark, "merged_orders"))


def csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw text columns as headed UTF-8 CSV and read them back as text, losing no spaces, NULLs or Unicode."""
    path = f"{storage.run_folder(spark, 'csv_round_trip')}/orders_raw_csv"
    csvfiles.write_text_csv(tables.order_loads(spark, base).select(*RAW_TEXT_COLUMNS), path)
    return csvfiles.read_text_csv(spark, path, list(RAW_TEXT_COLUMNS), multiline=True)


def publish_clean_orders(spark: SparkSession, base: str) -> DataFrame:
    """Test the clean model and publish it as Parquet only when all four tests are 0; returns the tests and the outcome."""
    target = f"{storage.run_folder(spark, 'publish_clean_orders')}/orders_clean"
    expected = tables.delivery_zones(spark, base).count()
    outcome = publish.publish_checked(clean_model(spark, base), expected, target)
    return outcome.summary(spark)


def publish_clean_orders_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Publish the clean model as Parquet, one folder per order month, and count rows per month read back."""
    target = f"{storage.run_folder(spark, 'publish_clean_orders_by_month')}/orders_clean"
    publish.write_by_month(clean_model(spark, base), target)
    return publish.rows_per_partition(spark, target)


def rebuild_order_model(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild raw table, name master, clean model, tests, checked publish and reports; one summary row."""
    return rebuild.rebuild(
        spark,
        tables.order_loads(spark, base),
        tables.name_aliases(spark, base),
        tables.delivery_zones(spark, base),
        storage.run_folder(spark, "rebuild_order_model"),
    )


def _model_copy(spark: SparkSession, base: str, root: str) -> str:
    """Write the clean model for the assistant to query (tests are not a gate here)."""
    path = f"{root}/orders_clean"
    clean_model(spark, base).write.mode("overwrite").parquet(path)
    return path


def run_reply_sql(spark: SparkSession, base: str) -> DataFrame:
    """Whether each request's extracted SQL ran on the model, with its result size or the error."""
    root = storage.run_folder(spark, "run_reply_sql")
    model_path = _model_copy(spark, base, root)
    with_sql = A.with_sql(A.parse_replies(tables.model_requests(spark, base))).select("request_id", "sql")
    out = answers.answer_requests(spark, with_sql, model_path, f"{root}/results")
    return out.select("request_id", "sql", "ran", "result_rows", "error")


def answer_logged_questions(spark: SparkSession, base: str) -> DataFrame:
    """Parse, extract, run and cost every logged request in one table."""
    root = storage.run_folder(spark, "answer_logged_questions")
    model_path = _model_copy(spark, base, root)
    replies = A.with_sql(A.parse_replies(tables.model_requests(spark, base)))
    answered = answers.answer_requests(spark, replies, model_path, f"{root}/results")
    # The price list travels as one row, since each answer lists all plans.
    plans = tables.token_prices(spark, base).agg(
        F.collect_list(F.struct("plan", "price_in_per_m", "price_out_per_m")).alias("_plans")
    )
    answered = answered.crossJoin(plans)
    costs = F.map_from_entries(
        F.transform(
            "_plans",
            lambda p: F.struct(
                p["plan"], A.cost_expr(F.col("tokens_in"), F.col("tokens_out"), p["price_in_per_m"], p["price_out_per_m"])
            ),
        )
    )
    return answered.select(
        "request_id", "question", "sql", "ran", "result_rows", "error", "tokens_in", "tokens_out", costs.alias("costs_usd")
    )


def sql_outcome_by_model(spark: SparkSession, base: str) -> DataFrame:
    """How often each model's SQL ran, failed, was rejected or was missing, with tokens."""
    root = storage.run_folder(spark, "sql_outcome_by_model")
    model_path = _model_copy(spark, base, root)
    replies = A.with_sql(A.parse_replies(tables.model_requests(spark, base)))
    answered = answers.answer_requests(spark, replies, model_path, f"{root}/results")
    return answers.outcomes_by(answered, "model")


def dashboard_or_assistant(spark: SparkSession, base: str) -> DataFrame:
    """The query shapes behind most questions, and the share of requests that a dashboard with them would cover."""
    root = storage.run_folder(spark, "dashboard_or_assistant")
    model_path = _model_copy(spark, base, root)
    replies = A.with_sql(A.parse_replies(tables.model_requests(spark, base))).select("question", "sql", "tokens_in", "tokens_out")
    return A.query_panels(answers.answer_requests(spark, replies, model_path, f"{root}/results"))


def rehearsed_questions(spark: SparkSession, base: str, least_tries: int = 5) -> DataFrame:
    """Questions each model can be trusted with: asked often enough, and its SQL ran every time."""
    root = storage.run_folder(spark, "rehearsed_questions")
    model_path = _model_copy(spark, base, root)
    replies = A.with_sql(A.parse_replies(tables.model_requests(spark, base))).select("question", "model", "sql")
    return A.rehearsed(answers.answer_requests(spark, replies, model_path, f"{root}/results"), least_tries)


def reports_from_published_model(spark: SparkSession, base: str, published: str | None = None) -> DataFrame:
    """The three analyst reports from the files of a published model.

    ``published`` is the Parquet folder of a model published earlier. Without it,
    the model is built and published first.
    """
    if published is None:
        published = _model_copy(spark, base, storage.run_folder(spark, "reports_from_published_model"))
    return reports.analyst_reports(spark.read.parquet(published))


def restate_reports_after_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """How deliveries change months already reported: orders added, removed, changed or relabelled, and both reorder rates.

    Where stored loads of one order disagree, the version before the deliveries
    uses the latest, so that only deliveries make a difference.
    """
    loads, new = upsert.loaded(tables.order_loads(spark, base)), upsert.delivered(tables.order_drops(spark, base))
    return restate.restated_by_deliveries(loads, new, tables.name_aliases(spark, base))


def process_order_deliveries(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The nightly run: check, load and merge delivered files, test, publish and report; one outcome per file.

    ``root`` names the folder whose tables earlier runs filled; without it, a new one is begun.
    """
    return nightly.process_deliveries(
        tables.order_loads(spark, base),
        tables.order_drops(spark, base),
        tables.name_aliases(spark, base),
        tables.delivery_zones(spark, base),
        root or storage.run_folder(spark, "process_order_deliveries"),
    )


def export_model_changes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every clean order that deliveries add, remove, change or relabel, for copies of the model kept elsewhere.

    ``target`` is a stored model that an earlier run brought up to date; without it, one is
    built from the stored loads first. Each run adds a version with its ``orders`` and ``changes``.
    """
    target = target or f"{storage.run_folder(spark, 'export_model_changes')}/model"
    aliases = tables.name_aliases(spark, base)
    if not storage.stored_versions(spark, target):
        storage.add_batch({"orders": maintain.begin(upsert.loaded(tables.order_loads(spark, base)), aliases)}, target)
    last = storage.stored_versions(spark, target)[-1].path
    with storage.reading(spark, f"{last}/orders") as orders:
        arrived = maintain.arrive(orders, upsert.delivered(tables.order_drops(spark, base)), aliases)
        parts = {"orders": maintain.brought_up_to_date(orders, arrived), "changes": maintain.changes(arrived)}
        return spark.read.parquet(f"{storage.add_batch(parts, target)}/changes")


def keep_order_versions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every version of each order with the time it was valid, to trace earlier figures to the values behind them.

    The versions of the stored loads are built once in ``target``; deliveries are then added to them.
    """
    target = target or storage.table_folder(spark, "order_versions")
    loads, aliases = upsert.loaded(tables.order_loads(spark, base)), tables.name_aliases(spark, base)
    new = storage.snapshot(upsert.delivered(tables.order_drops(spark, base)))
    if not storage.stored_versions(spark, target):
        storage.replace_stored(history.order_versions(loads, aliases), target)
    stored = storage.read_stored(spark, target)
    return storage.replace_stored(history.add_arrivals(stored, loads.unionByName(new), new, aliases), target)


def replay_nightly_reports(spark: SparkSession, base: str, root: str | None = None, keep: int = 3) -> DataFrame:
    """The three analyst reports as they stood after each missed night's deliveries.

    ``root`` names the folder of a run to go on with; ``keep`` models stay, reports stay for all nights.
    """
    return replay.replay_nights(
        tables.order_loads(spark, base),
        tables.order_drops(spark, base),
        tables.name_aliases(spark, base),
        root or storage.run_folder(spark, "replay_nightly_reports"),
        keep,
    )


def distinct_values_by_load_month(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Distinct order ids, customers, areas and restaurant spellings per month of load files, and over all files.

    ``target`` keeps a bitmap of each load file, so only files that it lacks are read.
    The rows over all files have no month.
    """
    target = target or f"{storage.run_folder(spark, 'distinct_values')}/bitmaps"
    fresh = distinct_counts.new_files(tables.order_loads(spark, base), target)
    if not fresh.isEmpty():
        distinct_counts.add_files(fresh, target)
    bitmaps = storage.read_batches(spark, target, "bitmaps")
    if bitmaps is None:
        return spark.createDataFrame([], "load_month string, column string, distinct_values long")
    month = F.regexp_extract("source_file", r"\d{4}-\d{2}", 0)
    by_month = distinct_counts.distinct_counts(bitmaps.withColumn("load_month", month), "load_month")
    every = distinct_counts.distinct_counts(bitmaps).select(F.lit(None).cast("string").alias("load_month"), "*")
    return by_month.unionByName(every)
