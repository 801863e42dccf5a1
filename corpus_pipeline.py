"""From raw documents to token ids: a pipeline of filters whose every stage is stored and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontamination, language_id, secrets, sentencepiece, simhash
from tributary.session import new_run_dir
from tributary.sources.tables import read_table

# Tells rows apart that repeat a doc_id or have none; set by the first stage, gone after the last.
ROW = "__pipeline_row__"


def numbered_columns(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with its columns named by position, so that no name clashes with what a stage adds, and the text's name."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))), f"c{docs.columns.index('text')}"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language is found: those without text or without a letter."""
    plain, text = numbered_columns(docs)
    found = language_id.identify(plain.withColumn(ROW, F.monotonically_increasing_id()), language_id.train(docs), text)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*plain.columns, ROW).toDF(*docs.columns, ROW)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, with the smallest id if any has one."""
    groups = simhash.near_duplicates(docs, id_column=ROW).join(docs.select(ROW, "doc_id"), ROW)
    first = (groups.groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first"), F.count("*").alias("rows"))
             .where("rows > 1").select("component_id", F.col(f"first.{ROW}").alias("kept")))
    copies = groups.join(first, "component_id").where(F.col(ROW) != F.col("kept")).select(ROW)
    return docs.join(copies, ROW, "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, names or units."""
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"), id_column=ROW).select(ROW)
    return docs.join(leaks, ROW, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask passwords, tokens and keys in the texts; no document goes."""
    plain, text = numbered_columns(docs)
    return secrets.mask_secrets(plain, text).toDF(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return sentencepiece.encode_texts(docs, sentencepiece.default_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; each is written below the shared work folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
