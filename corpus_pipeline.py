"""Turn a raw document corpus into packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder with the side tables, and returns a DataFrame. All but the last
return the columns of the documents. Between stages the documents are written
to the shared folder, so a lost executor costs no more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.decontaminate import without_overlaps
from tiffin.llm.line_dedup import remove_repeated_lines
from tiffin.llm.packing import pack_documents
from tiffin.llm.queries import toxicity_model
from tiffin.llm.simhash import keep_one_of_each
from tiffin.llm.toxicity import with_toxicity
from tiffin.sources.tables import read_table
from tiffin.storage import snapshot


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model, name="toxicity score").where("`toxicity score` < 0.5").drop("toxicity score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stand earlier in the corpus; `n_chars` follows the text."""
    kept = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return keep_one_of_each(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_overlaps(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 2048."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = snapshot(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
