"""Jobs over stored tables: each takes (spark, tables_dir) and returns one row per document or page."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    passage_dedup,
    personal_data,
    phrases,
    quality,
    sharding,
    token_files,
    vector_codes,
    warc,
)
from ledgerworks.llm.scratch import checkpointed, new_dir
from ledgerworks.sources.tables import read_table


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line-first cleaning for every document."""
    return quality.judge(read_table(spark, tables_dir, "documents")).drop("clean_text")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items."""
    found = decontamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and place of every document, and its shard if one more were added."""
    docs = read_table(spark, tables_dir, "documents")
    content = F.coalesce("text", F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.place(F.col("doc_id"), sharding.layout(shards)).alias("shard"),
        sharding.place(F.col("doc_id"), sharding.layout(shards + 1)).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return sharding.number_rows(placed, "shard", "doc_id").select(*columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn so that text forms, languages and sources share as many tokens as the corpus has."""
    docs = mixing.with_form(read_table(spark, tables_dir, "documents"))
    return mixing.mix(docs, mixing.FORM_LEVELS, F.col("total"), mixing.FORM_WEIGHTS)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token sequences and report each from the files: where it starts, its length, its checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents")
    return token_files.read_documents(token_files.write(docs, new_dir(spark, "tokens"), tokenizer_file))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives, normalise these, and report each page from them."""
    pages = read_table(spark, tables_dir, "pages")
    archives = warc.write_monolithic(pages, new_dir(spark, "warc"))
    return warc.read_pages(warc.normalise(archives, new_dir(spark, "warc-normal")))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the patterns find, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))

    def listed(spans: Column) -> Column:
        order = F.array(*(F.lit(k) for k in personal_data.KINDS))
        keyed = F.transform(
            spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("rank"), s["start"], s["end"], s["kind"])
        )
        return F.array_join(
            F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("by_pattern", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in personal_data.KINDS),
        F.sha2(listed(F.col("by_pattern")), 256).alias("base_sha256"),
        listed(F.concat("by_pattern", "by_tagger")).alias("spans"),
        F.size("by_tagger").cast("long").alias("n_by_tagger"),
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set and its component of near-duplicates."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeated passages cover, and a digest of what is left."""
    cut = passage_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predicted = language.identify(docs, language.fit(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").cast("long").alias("n_spans"))


def encode_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error per label, and a digest of the codebooks."""
    table = read_table(spark, tables_dir, "embeddings")
    vectors = checkpointed(vector_codes.usable(table))
    columns = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    books = vector_codes.fit(vectors)
    if books is None:
        return spark.createDataFrame([], columns)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    labels = table.select("vec_id", "label")
    encoded = checkpointed(vector_codes.encode(vectors, books).join(labels, "vec_id"))
    per_label = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return encoded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))[0]
