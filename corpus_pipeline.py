"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir holds the tables, and
returns the documents it keeps; the last returns the pieces of the packed
sequences. `run` writes every stage's result under the shared work folder, so a
lost executor or a failed stage never costs the stages before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm import bpe, line_templates, neardup, packing, profile_rules, toxicity
from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table


def row_key() -> Column:
    """A hash of a row's id and text, nulls included."""
    return F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull())


def keep(docs: DataFrame, key: Column, passed: DataFrame) -> DataFrame:
    """Documents whose key is a doc_id of `passed`."""
    keys = materialize(passed.select(F.col("doc_id").alias("__key")).distinct(), "kept_keys")
    return docs.join(keys, key == F.col("__key"), "left_semi")


def clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, judged by a model trained on the labels table.

    Each text is judged by itself, whether or not its id is null or repeated.
    """
    model = toxicity.train(docs, load_table(spark, sf_dir, "labels"))
    scores = toxicity.score_documents(docs.withColumn("doc_id", row_key()), model)
    return keep(docs, row_key(), scores.where(F.col("score") < toxicity.THRESHOLD))


def sound_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition and language-profile rules, each text judged by itself."""
    return keep(docs, row_key(), profile_rules.apply_rules(docs.withColumn("doc_id", row_key())).where("kept"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those of which nothing is left go."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row for each combination of id and text. Only rows that do repeat are shuffled whole."""
    keyed = docs.withColumn("__key", row_key())
    repeated = materialize(keyed.groupBy("__key").count().where("count > 1").select("__key"), "repeated_rows")
    once = keyed.join(repeated, "__key", "left_anti")
    return once.unionByName(keyed.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 percent of its shingles.

    Repeated rows leave once. Texts without an id count as documents of their
    own; different texts with the same id stay or go together.
    """
    own_id = F.coalesce("doc_id", -1 - F.xxhash64("text").bitwiseAND((1 << 62) - 1))
    groups = neardup.near_duplicates(docs.withColumn("doc_id", own_id), percent=80)
    return keep(without_repeats(docs), own_id, groups.where("kept"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences that keep the mixture of sources."""
    return packing.pack_documents(docs, bpe.vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", clean_language),
    ("quality rules", sound_prose),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
