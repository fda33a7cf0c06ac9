"""Removal of lines that recur across documents, by their template.

Boilerplate often differs in a field: a date, a name, a number. Lines are sorted
into a tree of fixed depth, first by their number of tokens and then by their
leading tokens. Tokens with digits are variable from the start; below a leaf the
tokens that more than half of its lines share are the template and the others
are variable, so two lines are one template only by the tokens both have. Lines that agree with their leaf's template are one template, any
other line is its own.

A template that occurs in enough documents is boilerplate, and so is a line that
occurs unchanged in a second one. Its lines stay in the document with the
smallest id and are dropped from all others, so nothing disappears from the
corpus as a whole.

Lines are compared by 64-bit hashes, of their templates and of themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table

#: Documents in which a template with variable fields recurs to be dropped, and those for an unchanged line.
LEAST_DOCUMENTS, LEAST_COPIES = 3, 2
#: Leading tokens that lead to a leaf of the tree, after the number of tokens.
LEADING_TOKENS = 3
#: Part of a line's tokens that must agree with its leaf's template.
SIMILARITY = 0.7

VARIABLE = "<*>"
#: A token that is neither variable nor holds digits.
CONSTANT = r"(?<!\S)(?!<\*>(?!\S))[^\s0-9]++(?!\S)"


def masked(line: Column) -> Column:
    """A line without outer blanks and with its tokens that hold digits made variable."""
    fields = F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", VARIABLE)
    return F.trim(F.when(line.rlike("[0-9]"), fields).otherwise(line))


def document_lines(text: Column) -> Column:
    """Distinct lines of a text that have something constant in them, masked; those with digits also unmasked."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(CONSTANT))
    unmasked = F.transform(F.filter(lines, lambda x: x.rlike("[0-9]")), F.trim)
    return F.array_distinct(F.concat(F.transform(lines, masked), unmasked))


def tokens(line: Column) -> Column:
    """Number of tokens of a masked line, told by its blanks."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def recurring_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Lines to drop, by document: doc_id, key (hash of the masked or the unmasked line).

    They are unchanged in at least LEAST_COPIES documents, or their template is in at least `least`.
    """
    lines = docs.select("doc_id", F.explode(document_lines(F.col("text"))).alias("line"))
    # Unmasked lines with digits are compared as they are and have no leaf.
    leaf = F.when(~F.col("line").rlike("[0-9]"), F.xxhash64(tokens(F.col("line")), F.substring_index("line", " ", LEADING_TOKENS)))
    fields = F.col("line").contains(VARIABLE).alias("fields")
    found = materialize(lines.select("doc_id", F.xxhash64("line").alias("key"), leaf.alias("leaf"), fields), "template_lines")
    counted = materialize(
        found.groupBy("leaf", "key", "fields").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first")), "template_counts"
    )

    # Leaves where several lines may be one template with variable fields.
    mixed = counted.where(F.col("leaf").isNotNull()).groupBy("leaf").agg(F.count(F.lit(1)).alias("lines"), F.sum("docs").alias("docs"))
    mixed = materialize(mixed.where((F.col("lines") > 1) & (F.col("docs") >= least)).select("leaf", "lines"), "template_leaves")
    held = lines.withColumn("leaf", leaf).where(tokens(F.col("line")) > LEADING_TOKENS).join(mixed, "leaf")
    held = materialize(held.withColumn("key", F.xxhash64("line")), "template_members")
    spread = held.groupBy("leaf", "key").agg(F.first("line").alias("line"), F.first("lines").alias("lines"))
    spread = materialize(spread.select("leaf", "key", "lines", F.posexplode(F.split("line", " ")).alias("place", "token")), "template_tokens")
    constant = spread.groupBy("leaf", "place", "token").agg(F.count(F.lit(1)).alias("holders"), F.first("lines").alias("lines"))
    constant = constant.where(2 * F.col("holders") > F.col("lines")).select("leaf", "place", "token", F.lit(1).alias("agrees"))
    alike = (
        spread.join(constant, ["leaf", "place", "token"], "left")
        .groupBy("leaf", "key")
        .agg((F.count("agrees") / F.count(F.lit(1))).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .select("leaf", "key")
    )
    members = held.select("leaf", "key", "doc_id").join(alike, ["leaf", "key"])
    shared = members.groupBy("leaf").agg(F.count_distinct("doc_id").alias("docs"), F.min("doc_id").alias("first"))
    general = alike.join(shared.where(F.col("docs") >= least), "leaf").select("key", "first")

    exact = counted.where(F.col("docs") >= F.when(F.col("fields"), least).otherwise(LEAST_COPIES)).select("key", "first")
    recurring = materialize(exact.unionByName(general).groupBy("key").agg(F.min("first").alias("first")), "template_recurring")
    dropped = found.join(recurring, "key").where(~F.col("doc_id").eqNullSafe(F.col("first")))
    return dropped.select("doc_id", "key")


def drop_recurring_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Documents without the lines that recur across them: unchanged in another one, or by template in at least `least`.

    Keeps every row and column of docs (doc_id, text and any others) and adds
    lines_dropped. A text can end up empty; a null text stays null. Each row
    counts as a document; rows with equal ids keep and lose the same lines, and a
    null id is never the first. Lines that are blank or hold only variable
    tokens stay.
    """
    drop = recurring_lines(docs, least).groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("key").alias("__keys"))
    drop = materialize(drop, "template_dropped")
    kept = F.filter(
        F.split("text", "\n"),
        lambda x: ~F.array_contains("__keys", F.xxhash64(masked(x))) & ~F.array_contains("__keys", F.xxhash64(F.trim(x))),
    )
    lost = F.col("__keys").isNotNull() & F.col("text").isNotNull()
    return (
        docs.join(drop, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
        .withColumn("__kept", F.when(lost, kept))
        .withColumn("lines_dropped", F.when(lost, F.size(F.split("text", "\n")) - F.size("__kept")).otherwise(0))
        .withColumn("text", F.when(lost, F.array_join("__kept", "\n")).otherwise(F.col("text")))
        .drop("__id", "__keys", "__kept")
    )


def drop_recurring_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents without recurring lines."""
    return drop_recurring_lines(load_table(spark, root, "documents"))
