"""Find exact copies of documents by sorting their content.

Splitters taken from a sample cut the normalised texts into ranges, one per
partition. An external sort puts equal texts next to each other, and each text
is compared in full with the one before it. A run of equal texts keeps its first
row, the one with the best id.

A text with very many copies would fill one range, so each text also has one of
as many slots as there are partitions, by its id. Splitters may fall between the
slots of one text. The runs that this makes are then tied together by digests:
one short row for each run, whatever its length.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.session import work_root
from cardwatch.sources.tables import read_table

# Characters that range borders are made of; texts that begin alike are then ordered by a hash.
HEAD = 24


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case and every other character unchanged."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def find_copies(docs: DataFrame, keep: list[str], text: str = "text", key: str = "doc_id", largest: bool = False) -> DataFrame:
    """Say of each row which one of its equals stays.

    Texts are equal when they are the same after lower-casing A to Z; a null
    text counts as empty, and empty texts are equal to each other. The smallest
    ``key`` stays, or the ``largest``; a null key only if all are null. Of rows
    with the same key and text one stays.

    Returns ``row`` (the columns ``keep``), ``keep_key``, ``group_size``,
    ``kept`` and ``text_sha256``, the digest of the lower-cased text. A table
    without rows gives none.
    """
    spark = docs.sparkSession
    work_root(spark)
    best_first = F.desc_nulls_last if largest else F.asc_nulls_last
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"), docs[f"`{key}`"].alias("key"),
                       lower_ascii(F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))).alias("text"))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    border = ["head", "hash", "slot"]
    ranges = rows.withColumns({"head": F.substring("text", 1, HEAD), "hash": F.xxhash64("text"), "slot": F.pmod(F.xxhash64("key"), F.lit(slots)).cast("int")}) \
        .repartitionByRange(*border)

    # The window needs no further exchange: rows that agree in head, hash and slot are in one range.
    ordered = Window.partitionBy(*border).orderBy("text", best_first("key"))
    compared = ranges.withColumn("leads", ~F.col("text").eqNullSafe(F.lag("text").over(ordered)))
    sorted_rows = compared.select("row", "key", "slot", "leads", F.sha2("text", 256).alias("text_sha256")).checkpoint()

    one_text = Window.partitionBy("text_sha256")
    runs = sorted_rows.groupBy("text_sha256", "slot").agg(F.count("*").alias("n"), F.first(F.when(F.col("leads"), F.struct("key")), True)["key"].alias("first_key"))
    groups = runs.withColumns({"group_size": F.sum("n").over(one_text), "place": F.row_number().over(one_text.orderBy(best_first("first_key"), "slot")),
                               "keep_key": F.first("first_key").over(one_text.orderBy(best_first("first_key"), "slot"))})
    several = groups.filter("group_size > 1").select("text_sha256", "slot", "group_size", "keep_key", (F.col("place") == 1).alias("stays"))
    return sorted_rows.join(several, ["text_sha256", "slot"], "left").select(
        "row", F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep_key")).alias("keep_key"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), (F.col("leads") & F.coalesce("stays", F.lit(True))).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the newest one with the same text, and how many there are."""
    found = find_copies(read_table(spark, data_dir, "documents"), ["doc_id"], largest=True)
    return found.select("row.doc_id", F.col("keep_key").alias("keep_id"), "group_size", "kept", "text_sha256")
