"""Jobs over the logged requests of the question-to-SQL assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import assistant as A
from tiffin.sources import tables


def build_prompts(spark: SparkSession, base: str) -> DataFrame:
    """The JSON request body for every logged question, in its backend's shape, at temperature 0."""
    return A.build_prompts(tables.model_requests(spark, base))


def parse_model_replies(spark: SparkSession, base: str) -> DataFrame:
    """Reply text and token counts from every logged JSON reply body."""
    out = A.parse_replies(tables.model_requests(spark, base))
    return out.select("request_id", "backend", "reply_text", "tokens_in", "tokens_out")


def extract_reply_sql(spark: SparkSession, base: str) -> DataFrame:
    """The SQL statement pulled out of every reply's free text."""
    return A.with_sql(A.parse_replies(tables.model_requests(spark, base))).select("request_id", "sql")


def token_cost(spark: SparkSession, base: str) -> DataFrame:
    """Total tokens and cost of every logged request under every price plan."""
    usage = A.parse_replies(tables.model_requests(spark, base))
    return A.token_cost(usage, tables.token_prices(spark, base))


def cost_projection(spark: SparkSession, base: str) -> DataFrame:
    """Daily and yearly cost of the question service per model and price plan for 10,000 users asking 5 questions a day."""
    usage = A.parse_replies(tables.model_requests(spark, base))
    return A.cost_projection(usage, tables.token_prices(spark, base))


def daily_token_usage(spark: SparkSession, base: str) -> DataFrame:
    """Requests, tokens and failed replies per day, backend and model."""
    return A.daily_usage(A.parse_replies(tables.model_requests(spark, base)))


def question_frequency(spark: SparkSession, base: str) -> DataFrame:
    """How often each question is asked once case, spacing and end punctuation are ignored, with mean input tokens."""
    return A.question_frequency(A.parse_replies(tables.model_requests(spark, base)))


def question_answer_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Per normalised question: asks, distinct SQL texts written, and asks without a query."""
    return A.answer_consistency(A.with_sql(A.parse_replies(tables.model_requests(spark, base))))
