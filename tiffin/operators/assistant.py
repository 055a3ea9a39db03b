"""The question-to-SQL assistant's log: prompts, replies, extracted SQL, usage and cost.

Every request is one row, so each step is a projection or an aggregation
over the log. Price plans are a table: every request, or every group of them,
is priced under every plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.text import extract_sql, question_key, sql_shape, starts_with_query
from tiffin.operators.model import CLEAN_SCHEMA

_SPARK_TYPE_NAMES = {
    "StringType()": "STRING",
    "DateType()": "DATE",
    "DoubleType()": "DOUBLE",
    "IntegerType()": "INT",
}


def schema_text(table: str = "orders_clean", schema: T.StructType = CLEAN_SCHEMA) -> str:
    """Describe a table for the model: one line per column with type and comment."""
    lines = [f"Table: {table}  (one row per food-delivery order)"]
    for f in schema.fields:
        kind = _SPARK_TYPE_NAMES.get(repr(f.dataType), f.dataType.simpleString().upper())
        lines.append(f"  {f.name:<26}{kind:<8} {f.metadata.get('comment', '')}".rstrip())
    return "\n".join(lines)


def system_text(table: str = "orders_clean", schema: T.StructType = CLEAN_SCHEMA) -> str:
    """The fixed instructions sent with every question."""
    return (
        f"Answer each question about food deliveries with a Spark SQL query over {table}.\n\n"
        f"{schema_text(table, schema)}\n\n"
        f"Your whole reply is executed as it stands: a single SELECT that reads {table} alone and "
        "changes nothing. Give a share as 100 times the average of a column of zeros and ones, to "
        "one decimal. Put the rows that matter most first and stop after ten (LIMIT 10)."
    )


def build_prompts(requests: DataFrame, system: str | None = None) -> DataFrame:
    """Per request, the JSON body its backend expects, at temperature 0.

    'lmstudio' gets a chat body (system and user messages); 'ollama' gets a
    generate body with the system text, the prompt and options.
    """
    s = F.lit(system if system is not None else system_text())
    chat = F.to_json(
        F.struct(
            F.col("model").alias("model"),
            F.array(
                F.struct(F.lit("system").alias("role"), s.alias("content")),
                F.struct(F.lit("user").alias("role"), F.col("question").alias("content")),
            ).alias("messages"),
            F.lit(0).alias("temperature"),
            F.lit(False).alias("stream"),
        )
    )
    generate = F.to_json(
        F.struct(
            F.col("model").alias("model"),
            s.alias("system"),
            F.col("question").alias("prompt"),
            F.lit(False).alias("stream"),
            F.lit(False).alias("think"),
            F.struct(F.lit(0).alias("temperature")).alias("options"),
        )
    )
    payload = F.when(F.col("backend") == "lmstudio", chat).when(F.col("backend") == "ollama", generate)
    return requests.select("request_id", "backend", payload.alias("payload"))


def _count(v: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(v, path, "bigint"), F.lit(0).cast("long"))


_REPLY_FIELDS = """
    choices array<struct<message: struct<content: string>>>, usage struct<prompt_tokens: bigint, completion_tokens: bigint>,
    response string, prompt_eval_count bigint, eval_count bigint, broken string"""


def parse_replies(requests: DataFrame) -> DataFrame:
    """Reply text and token counts from raw JSON bodies of either backend shape.

    lmstudio: text at choices[0].message.content (NULL when absent), tokens at
    usage.prompt_tokens / usage.completion_tokens. ollama: text at response
    ('' when the key is absent), tokens at prompt_eval_count / eval_count.
    Missing counts are 0; a NULL or invalid body gives NULL text and 0 counts.
    Of a key that a body repeats, the last value counts.
    """
    v = F.try_parse_json(F.col("body"))
    is_chat = F.col("backend") == "lmstudio"
    chat_text = F.try_variant_get(v, "$.choices[0].message.content", "string")
    response = F.try_variant_get(v, "$.response", "variant")
    gen_text = F.when(response.isNull(), F.lit("")).otherwise(
        F.try_variant_get(v, "$.response", "string")
    )
    text = F.when(is_chat, chat_text).otherwise(gen_text)
    tin = F.when(is_chat, _count(v, "$.usage.prompt_tokens")).otherwise(_count(v, "$.prompt_eval_count"))
    tout = F.when(is_chat, _count(v, "$.usage.completion_tokens")).otherwise(_count(v, "$.eval_count"))
    # A variant refuses repeated keys, which JSON allows; such bodies are read into fixed fields.
    fields = F.from_json("body", _REPLY_FIELDS, {"columnNameOfCorruptRecord": "broken"})
    repeats = v.isNull() & F.col("body").isNotNull() & fields["broken"].isNull()
    chat = F.try_element_at(fields["choices"], F.lit(1))["message"]["content"]
    read = {
        "reply_text": (text, chat, F.coalesce(fields["response"], F.lit(""))),
        "tokens_in": (tin, fields["usage"]["prompt_tokens"], fields["prompt_eval_count"]),
        "tokens_out": (tout, fields["usage"]["completion_tokens"], fields["eval_count"]),
    }
    found = {
        name: F.when(v.isNotNull(), usual).when(repeats, F.when(is_chat, from_chat).otherwise(from_other))
        for name, (usual, from_chat, from_other) in read.items()
    }
    zero = F.lit(0).cast("long")
    return requests.select(
        "*", *(value.alias(name) if name == "reply_text" else F.coalesce(value, zero).alias(name) for name, value in found.items())
    )


def with_sql(replies: DataFrame) -> DataFrame:
    """Adds ``sql``, the statement extracted from ``reply_text``."""
    return replies.withColumn("sql", extract_sql("reply_text"))


def cost_expr(tin: Column, tout: Column, pin: Column, pout: Column) -> Column:
    """tokens_in / 1e6 * price_in + tokens_out / 1e6 * price_out, NULL unless both prices are set."""
    return F.when(
        pin.isNotNull() & pout.isNotNull(),
        tin / F.lit(1_000_000.0) * pin + tout / F.lit(1_000_000.0) * pout,
    )


def token_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per request and plan with total tokens and cost in the plan's currency."""
    return usage.select("request_id", "tokens_in", "tokens_out").crossJoin(prices).select(
        "request_id",
        "plan",
        "tokens_in",
        "tokens_out",
        (F.col("tokens_in") + F.col("tokens_out")).alias("total_tokens"),
        cost_expr(F.col("tokens_in"), F.col("tokens_out"), F.col("price_in_per_m"), F.col("price_out_per_m")).alias(
            "cost_usd"
        ),
    )


def cost_projection(
    usage: DataFrame,
    prices: DataFrame,
    users: int = 10_000,
    per_day: int = 5,
    rate: float | None = None,
    by: str = "model",
) -> DataFrame:
    """Daily and yearly cost of the service per ``by`` group and plan.

    The mean cost per question is a linear function of the mean token counts,
    so requests are reduced to one row per group before plans are applied.
    """
    per = usage.groupBy(by).agg(
        F.count(F.lit(1)).alias("questions"),
        F.avg("tokens_in").alias("_tin"),
        F.avg("tokens_out").alias("_tout"),
    )
    per = per.crossJoin(prices.select("plan", "price_in_per_m", "price_out_per_m"))
    cpq = cost_expr(F.col("_tin"), F.col("_tout"), F.col("price_in_per_m"), F.col("price_out_per_m"))
    daily = F.col("cost_per_question_usd") * F.lit(float(users * per_day))
    out = per.select(
        by,
        "plan",
        "questions",
        cpq.alias("cost_per_question_usd"),
    ).withColumn("daily_usd", daily)
    out = out.withColumn("yearly_usd", F.col("daily_usd") * F.lit(365.0))
    yearly_inr = F.col("yearly_usd") * F.lit(float(rate)) if rate else F.lit(None).cast("double")
    return out.withColumn("yearly_inr", yearly_inr)


def daily_usage(replies: DataFrame) -> DataFrame:
    """Requests, tokens and failed replies per day, backend and model."""
    failed = F.col("reply_text").isNull() | (F.col("reply_text") == "")
    return replies.groupBy(
        F.to_date("sent_at").alias("day"), "backend", "model"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("tokens_in").cast("long").alias("tokens_in"),
        F.sum("tokens_out").cast("long").alias("tokens_out"),
        F.count(F.when(failed, 1)).alias("failed_replies"),
    )


def question_frequency(replies: DataFrame) -> DataFrame:
    """How often each normalised question is asked, with mean input tokens."""
    return replies.groupBy(question_key("question").alias("question_norm")).agg(
        F.count(F.lit(1)).alias("asks"),
        F.avg("tokens_in").alias("avg_tokens_in"),
    )


def answer_consistency(with_sql_df: DataFrame) -> DataFrame:
    """Per normalised question: asks, distinct SQL texts, and asks with no query."""
    sql = F.col("sql")
    has_text = sql.isNotNull() & (sql != "")
    return with_sql_df.groupBy(question_key("question").alias("question_norm")).agg(
        F.count(F.lit(1)).alias("asks"),
        F.count_distinct(F.when(has_text, sql)).alias("distinct_sql"),
        F.count(F.when(~has_text | ~starts_with_query(sql), 1)).alias("no_sql"),
    )


def rehearsed(answered: DataFrame, least_tries: int = 5) -> DataFrame:
    """Per normalised question and model: tries, tries whose SQL ran, and whether to ``keep`` the pair.

    A pair is kept when it was tried often enough and its SQL ran every time.
    """
    counted = answered.groupBy(question_key("question").alias("question_norm"), "model").agg(
        F.count(F.lit(1)).alias("tries"), F.count_if(F.col("status") == "ok").alias("runs")
    )
    return counted.withColumn("keep", (F.col("tries") >= least_tries) & (F.col("runs") == F.col("tries")))


def query_panels(answered: DataFrame) -> DataFrame:
    """Shapes of the queries that ran, most requested first, with the share of all requests they would cover.

    A dashboard with the first n panels answers ``covered_pct`` of the n-th. The ranking
    runs over one row per shape.
    """
    shapes = (
        answered.where("ran")
        .groupBy(sql_shape("sql").alias("shape"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct(question_key("question")).alias("questions"),
            F.sum(F.col("tokens_in") + F.col("tokens_out")).alias("tokens"),
        )
    )
    first = Window.orderBy(F.desc("requests"), "shape")
    so_far = F.sum("requests").over(first.rowsBetween(Window.unboundedPreceding, 0))
    every = answered.agg(F.count(F.lit(1)).alias("_all"))
    ranked = shapes.select(F.row_number().over(first).cast("long").alias("panel"), "*", so_far.alias("_so_far"))
    return ranked.crossJoin(F.broadcast(every)).select(
        "panel", "shape", "requests", "questions", "tokens", (100.0 * F.col("_so_far") / F.col("_all")).alias("covered_pct")
    )
