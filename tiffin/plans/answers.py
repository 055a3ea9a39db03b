"""Run model-written SQL against the published clean model, safely and in bulk.

Each distinct SQL text is planned once, in a session of its own where the model is the
only view and functions that call Java methods are gone. Spark's parser decides
whether a text is exactly one query, which rules out anything that writes. The
analysed plan, subqueries included, then shows what it would read: only the
published model's files, and rows that the query makes itself, are allowed.

Accepted queries run together as one union per batch and their rows are written by
Spark as JSON text; no result passes through the driver. A runtime failure in a batch
is isolated by rerunning its queries one by one, so one bad query never stops the
job. A caller may set a time limit, after which a query is interrupted and
reported as timed out.
"""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.text import starts_with_query

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("sql", T.StringType(), False),
        T.StructField("sql_key", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
    ]
)

_RESULT_SCHEMA = "sql_key string, row_json string"

_CALLS_JAVA = ("reflect", "java_method", "try_reflect")
# Plan leaves that read nothing stored, or stand for a part of the plan that is looked at by itself.
_UNSTORED = {"OneRowRelation", "LocalRelation", "Range", "CTERelationRef"}


def sql_key(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@dataclass
class Checked:
    text: str
    key: str
    status: str
    error: str | None
    frame: DataFrame | None = None


def register_model(spark: SparkSession, model_path: str, view: str = "orders_clean") -> str:
    """Expose the published model as a temporary view, take away calls to Java, and return the folder it reads."""
    functions = spark._jsparkSession.sessionState().functionRegistry()
    for name in _CALLS_JAVA:
        functions.dropFunction(spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name))
    model = spark.read.parquet(model_path)
    model.createOrReplaceTempView(view)
    (folder,) = _stored_sources(model)
    return folder


def _stored_sources(frame: DataFrame) -> set[str]:
    """Folders that a query reads, and the kinds of all other stored relations, from its analysed plan."""
    plan = frame._jdf.queryExecution().analyzed()
    inner = plan.subqueriesAll()
    sources = set()
    for part in [plan, *(inner.apply(i) for i in range(inner.size()))]:
        leaves = part.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            kind = leaf.getClass().getSimpleName()
            if kind == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                sources.add(leaf.relation().location().rootPaths().mkString(","))
            elif kind not in _UNSTORED:
                sources.add(kind)
    return sources


def _message(e: Exception) -> str:
    return str(e).strip() or type(e).__name__


def check_query(spark: SparkSession, text: str, model_folder: str) -> Checked:
    """Plan one SQL text if it is a single query that reads nothing stored but the model."""
    key = sql_key(text)
    # A statement may still end in semicolons after extraction ('SELECT 9;').
    query = re.sub(r"[\s;]+$", "", text)
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
        frame = spark.sql(query)
        other = _stored_sources(frame) - {model_folder}
    except ParseException as e:
        return Checked(text, key, "rejected", "not a single query: " + _message(e))
    except Exception as e:
        return Checked(text, key, "failed", _message(e))
    if other:
        return Checked(text, key, "rejected", "reads data outside the published model: " + ", ".join(sorted(other)))
    return Checked(text, key, "ok", None, frame)


def _unique_names(names: list[str]) -> list[str]:
    """Number repeated names, which Spark compares without regard to case."""
    taken = {n.lower() for n in names}
    seen: set[str] = set()
    out = []
    for name in names:
        new, number = name, 1
        while new.lower() in seen or (number > 1 and new.lower() in taken):
            number += 1
            new = f"{name}_{number}"
        seen.add(new.lower())
        out.append(new)
    return out


def _result_rows(c: Checked) -> DataFrame:
    frame = c.frame.toDF(*_unique_names(c.frame.columns))
    return frame.select(
        F.lit(c.key).alias("sql_key"),
        F.to_json(F.struct(*[F.col(f"`{n}`") for n in frame.columns])).alias("row_json"),
    )


def _write(frames: list[DataFrame], path: str, timeout_s: float | None = None) -> None:
    """Append the union of result frames; cancel the write's jobs after ``timeout_s``."""
    df = reduce(DataFrame.unionByName, frames)
    if not timeout_s:
        df.write.mode("append").parquet(path)
        return
    sc = df.sparkSession.sparkContext
    tag = f"answers-{uuid.uuid4().hex}"
    # Cancelled tasks are interrupted, so they free their cores at once.
    before = sc.getLocalProperty("spark.job.interruptOnCancel")
    sc.setInterruptOnCancel(True)
    sc.addJobTag(tag)
    fired = threading.Event()

    def cancel() -> None:
        fired.set()
        sc.cancelJobsWithTag(tag)

    timer = threading.Timer(timeout_s, cancel)
    timer.start()
    try:
        df.write.mode("append").parquet(path)
    except Exception as e:
        if fired.is_set():
            raise TimeoutError(f"ran longer than {timeout_s:g} s and was cancelled") from e
        raise
    finally:
        timer.cancel()
        sc.removeJobTag(tag)
        sc.setLocalProperty("spark.job.interruptOnCancel", before)


def run_texts(
    spark: SparkSession,
    texts: Iterable[str],
    model_path: str,
    results_path: str,
    batch: int = 50,
    view: str = "orders_clean",
    planners: int = 8,
    timeout_s: float | None = None,
) -> Iterator[Checked]:
    """Check and run SQL texts; result rows go to ``results_path`` keyed by sql_key.

    Texts are planned and run ``batch`` at a time, and what they came to is handed
    on before the next ones are read.
    """
    session = spark.newSession()
    model_folder = register_model(session, model_path, view)

    def run(pending: list[Checked]) -> None:
        try:
            _write([_result_rows(c) for c in pending], results_path, timeout_s)
        except Exception:
            for c in pending:
                try:
                    _write([_result_rows(c)], results_path, timeout_s)
                except TimeoutError as e:
                    c.status, c.error = "timed_out", str(e)
                except Exception as e:
                    c.status, c.error = "failed", _message(e)

    # Planning happens on the driver; several texts are planned at once.
    with ThreadPoolExecutor(max_workers=planners) as pool:
        for group in batched(texts, batch):
            planned = list(pool.map(lambda t: check_query(session, t, model_folder), group))
            if accepted := [c for c in planned if c.status == "ok"]:
                run(accepted)
            for c in planned:
                c.frame = None
            yield from planned


def answer_requests(
    spark: SparkSession,
    with_sql: DataFrame,
    model_path: str,
    results_path: str,
) -> DataFrame:
    """Per request: whether its ``sql`` ran, the error if not, and the number of result rows.

    ``status`` tells more: ok, failed (did not plan or run), rejected (not a single
    query, or one that reads other data) and no_sql (NULL, or it did not run and doesn't
    begin with SELECT or WITH). Full results are stored in ``results_path``, and what
    became of each text beside it; neither is held on the driver. Texts that differ only
    in semicolons and white space at their end are one query, and run once.
    """
    query = F.regexp_replace("sql", r"[\s;]+\z", "")
    texts = with_sql.select(query.alias("sql")).where("sql is not null").distinct().orderBy("sql").toLocalIterator()
    outcomes = f"{results_path}_outcomes"
    spark.createDataFrame([], STATUS_SCHEMA).write.parquet(outcomes)
    for group in batched(run_texts(spark, (r.sql for r in texts), model_path, results_path), 500):
        rows = spark.createDataFrame([(c.text, c.key, c.status, c.error) for c in group], STATUS_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(outcomes)
    status = spark.read.parquet(outcomes).withColumnRenamed("sql", "_sql")
    spark.createDataFrame([], _RESULT_SCHEMA).write.mode("append").parquet(results_path)
    counts = spark.read.parquet(results_path).groupBy("sql_key").agg(F.count(F.lit(1)).alias("result_rows"))
    joined = with_sql.join(status.join(counts, "sql_key", "left"), query == F.col("_sql"), "left")
    ran = F.coalesce(F.col("status") == "ok", F.lit(False))
    return joined.select(
        *with_sql.columns,
        ran.alias("ran"),
        F.when(ran, F.coalesce("result_rows", F.lit(0)).cast("long")).alias("result_rows"),
        F.when(~ran, F.coalesce("error", F.lit("no SQL"))).alias("error"),
        F.when(~ran & ~starts_with_query("sql"), "no_sql").otherwise(F.col("status")).alias("status"),
    )


def outcomes_by(answered: DataFrame, by: str = "model") -> DataFrame:
    """Per group: requests, how many of their queries ran, failed, were rejected or
    held no query, the share that ran, and token totals."""
    status = F.col("status")
    return answered.groupBy(by).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status == "ok", 1)).alias("ok"),
        F.count(F.when(status == "failed", 1)).alias("failed"),
        F.count(F.when(status == "rejected", 1)).alias("rejected"),
        F.count(F.when(status == "no_sql", 1)).alias("no_sql"),
        F.round(F.lit(100.0) * F.avg((status == "ok").cast("int")), 1).alias("ok_pct"),
        F.sum("tokens_in").cast("long").alias("tokens_in"),
        F.sum("tokens_out").cast("long").alias("tokens_out"),
    )
