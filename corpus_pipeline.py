"""Turning raw documents into training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept. Between stages the documents are stored, so a lost
executor repeats one stage at most.

Documents without an id cannot be told apart: they are cleaned and encoded, but
never dropped as copies or for benchmark passages. Of repeated rows of one id,
one stays. Null texts are empty, and fail the quality rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm import decontamination, mixing, near_dedup, quality, token_files
from ledgerworks.llm.scratch import new_dir
from ledgerworks.operators.components import stored
from ledgerworks.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and from the others the lines that fail."""
    judged = quality.judge(docs, carry=docs.columns).where("kept")
    cleaned = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    return judged.select(
        *(cleaned[f.name].cast(f.dataType).alias(f.name) if f.name in cleaned else F.col(f"source.`{f.name}`") for f in docs.schema)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document."""
    # Both lists of ids are stored, so that Spark knows their sizes and need not shuffle the texts for short ones.
    copies = stored(near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id").distinct())
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    single = docs.join(copies.union(repeated), "doc_id", "left_anti")
    one_of_repeated = docs.join(repeated.join(copies, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(one_of_repeated).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add a second copy of documents from forms, languages and sources that hold less than their target weight.

    The weights share out as many tokens as there are. A branch with fewer tokens
    than its share is read up to twice; the others keep all they have, once.
    """
    chosen = mixing.mix(mixing.with_form(docs), mixing.FORM_LEVELS, F.col("total"), mixing.FORM_WEIGHTS, max_epochs=2)
    again = chosen.where("epoch > 0").select("doc_id").distinct()
    return docs.unionByName(docs.join(again, "doc_id", "left_semi").select(docs.columns))


def write_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Store the documents as token sequences; one row per document from the files."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_documents(token_files.write(docs, new_dir(spark, "tokens"), tokenizer_file))


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token sequences", write_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
