"""Lines that recur across documents (menus, licence notes, footers) stay in one document only.

1. Every text is split into lines; a line's key is the line without white space at both ends, with
   A-Z lower-cased. Keys are hashed to 128 bits, once per document, and counted over all documents.
2. Keys that enough documents hold are looked up for every line again; what comes back is only the
   position of each line to drop.
3. Each document is put together from the positions that are left.

A key that every document holds is one row per task before the count is shuffled. Texts themselves are
shuffled once, to meet their positions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold.llm.scratch import Scratch, small_side

SPACE = " \t\n\x0b\x0c\r"


def _line_keys(text: Column) -> Column:
    """The key of every line of a text, in order."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lowered, "\n"), lambda line: F.trim(line, F.lit(SPACE)))


def _hashed(lines: DataFrame, min_chars: int) -> DataFrame:
    """Replace `key` by two independent 64-bit hashes; short keys are left out."""
    long_enough = lines.where(F.length("key") >= min_chars)
    return long_enough.withColumns({"x": F.xxhash64("key"), "y": F.xxhash64(F.lit(1), "key")}).drop("key")


def _keep(text: Column, dropped: Column) -> Column:
    """The text without the lines at the positions `dropped`."""
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    # the lines are bound to a variable, so the text is split once and not once per position
    joined = F.transform(F.array(lines), lambda every: F.array_join(F.transform(left, lambda i: F.get(every, i)), "\n"))
    return F.when(dropped.isNull(), text).otherwise(joined[0])


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_docs: int = 3, min_chars: int = 20
) -> DataFrame:
    """One row per document: id, text (the lines that stay, joined by line feeds), n_lines, n_dropped.

    A line goes if its key has at least `min_chars` characters, at least `min_docs` documents hold it,
    and this document isn't the one with the largest id among them. That one keeps all its copies.

    - A null text is an empty one: a single empty line, which always stays.
    - A row without an id is a document too; it keeps a repeated line only if no document with an id has it.
    - Every row is a document of its own, also if its id repeats; rows with the largest id all keep the line.
    - Other columns are ignored; their names may clash with any used here.
    """
    docs = docs.select(F.col(id_column).alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    keys = docs.select("doc", F.explode(F.array_distinct(_line_keys(F.col("text")))).alias("key"))
    seen = _hashed(keys, min_chars).groupBy("x", "y").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
    repeated = small_side(Scratch(docs.sparkSession, "line-dedup"), seen.where(F.col("n") >= min_docs).drop("n"))

    lines = docs.select("doc", "version", F.posexplode(_line_keys(F.col("text"))).alias("at", "key"))
    hits = _hashed(lines, min_chars).join(repeated, ["x", "y"]).where(~F.col("doc").eqNullSafe(F.col("keeper")))
    hits = hits.groupBy(F.col("doc").alias("of"), F.col("version").alias("of_version")).agg(F.collect_set("at").alias("dropped"))
    out = docs.join(hits, F.col("doc").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    return out.select(
        F.col("doc").alias(id_column),
        _keep(F.col("text"), F.col("dropped")).alias("text"),
        F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
