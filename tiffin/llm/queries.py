"""Corpus jobs over the tables of one folder, with production settings.

Each takes the session and the folder that holds the tables, applies one
operator to a whole table and returns its full result in compact form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.decontaminate import find_overlaps
from tiffin.llm.main_text import extract_main_text
from tiffin.llm.packing import pack_documents
from tiffin.llm.repeated_text import remove_repeated_text
from tiffin.llm.secrets import find_secrets
from tiffin.llm.simhash import near_duplicates
from tiffin.llm.toxicity import Model, learn, with_toxicity
from tiffin.llm.url_filter import Rule, judge_urls
from tiffin.llm.vector_search import nearest
from tiffin.llm.warc import read_records, write_archives
from tiffin.sources.tables import read_table
from tiffin.storage import run_folder


SITE_RULES = (
    Rule("block", "net/"),
    Rule("allow", "example.net/en/"),
    Rule("block", "example.com/de/"),
    Rule("allow", "org/fr/"),
)


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    kept = remove_repeated_text(read_table(spark, sf_dir, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, max_bits=3)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), capacity=2048, with_ids=False)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, in the whole table, of every vector whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    pages = read_table(spark, sf_dir, "pages")
    records = read_records(write_archives(pages, run_folder(spark, "archives")))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page").cast(kind).alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, changed words included."""
    return find_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    listed = "array_join(transform({0}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(known, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(F.expr(listed.format("known")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("array_sort(concat(known, random))")).alias("spans"),
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page, without anything around it."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labels of four fifths of the documents; the others stay for testing."""
    return learn(docs, labels.where(~_held_out()))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without a fifth of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), model, name="score").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, by its address alone."""
    return judge_urls(read_table(spark, sf_dir, "pages"), SITE_RULES)
