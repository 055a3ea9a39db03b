"""The corpus pipeline on a small folder of tables. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tiffin.storage import run_folder

KIND = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, docs):
    folder = run_folder(spark, "tables")
    spark.createDataFrame([(*d, "en", "s", len(d[1] or "")) for d in docs], KIND).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdeghjk", k=rng.randint(2, 8))) for _ in range(n))
    clean = {i: prose(60) + "\n" + prose(60) for i in range(10)}
    shared, passage = prose(12), prose(30)
    docs = list(clean.items()) + [
        (20, "you stupid idiot, you are a moron and a worthless loser"),
        (21, prose(50) + "\n" + shared), (22, prose(50) + "\n" + shared),
        (23, clean[3].replace("\n", " ")), (24, prose(40) + " " + passage.upper() + " " + prose(40)),
        (25, None), (26, ""), (None, prose(50)), (None, prose(50)), (27, "long " * 30_000),
    ]
    folder = tables(spark, docs)
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    table, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, folder)
        assert table.schema == spark.read.parquet(f"{folder}/documents.parquet").schema
        kept[name] = {r.doc_id: r.text for r in table.collect()}
    assert set(kept["toxicity"]) == {d for d, _ in docs} - {20}
    assert kept["line dedup"][21].endswith(shared) and shared not in kept["line dedup"][22]
    assert set(kept["near duplicates"]) == set(clean) | {21, 22, 24, 25, 27, None}
    assert set(kept["benchmark decontamination"]) == set(kept["near duplicates"]) - {24}
    assert {i: kept["benchmark decontamination"][i] for i in clean} == clean
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert set(packed["doc_id"].dropna()) == set(kept["benchmark decontamination"]) - {None}


def test_empty_tables(spark):
    folder = tables(spark, [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
