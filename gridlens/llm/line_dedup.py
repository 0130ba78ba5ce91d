"""Remove lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import id_in, id_out, settle

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["one", "two"]
# At most this many lines travel by broadcast (24 bytes each): the most frequent ones.
_BROADCAST_LINES = 100_000


def _key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z lower-cased."""
    line = F.btrim(line, F.lit(_SPACE))
    plain = F.octet_length(line) == F.length(line)  # ASCII only, where the faster function does the same
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def _without(lines: Column, drops: Column) -> Column:
    """The lines whose positions are not in the sorted ``drops``, in time linear in both."""
    def stretch(k: Column) -> Column:
        start = F.when(k == 0, F.lit(0)).otherwise(F.element_at(drops, F.greatest(k, F.lit(1))) + 1)
        stop = F.when(k == F.size(drops), F.size(lines)).otherwise(F.get(drops, k))
        return F.slice(lines, start + 1, stop - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(drops)), stretch))


def remove_shared_lines(documents: DataFrame, min_documents: int = 3, min_length: int = 20,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line found in at least ``min_documents`` documents, but for the one with the largest id.

    Lines are equal if they are after removing white space at both ends and lower-casing
    A-Z; only those of at least ``min_length`` characters are judged. Each is reduced to its
    document, position and 128-bit hash, so texts are never shuffled to be compared. Counts
    are aggregated before every exchange. The verdicts on the most frequent lines go back to
    the documents by broadcast, however many hold them; each of the others belongs to few
    rows and is joined by hash.

    Returns one row per input row: ``id_col``, ``kept_text`` (the other lines in order,
    joined by line breaks), ``n_lines`` (before dropping) and ``n_dropped``. A null or empty
    text is one empty line. Rows that share an id are one document: they count once, and keep
    a line together. A null id ranks as the smallest.
    """
    plain = documents.select(id_in(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    plain = plain.withColumn("print", F.xxhash64("text"))
    keys = (plain.select("id", "print", F.posexplode(F.split("text", "\n")).alias("position", "line"))
            .withColumn("line", _key(F.col("line"))).where(F.length("line") >= min_length)
            .select("id", "print", "position", F.xxhash64("line").alias("one"), F.xxhash64(F.lit(1), "line").alias("two")))
    keys = settle(keys, "line-keys")

    shared = settle(keys.groupBy(*_KEY, "id").agg(F.lit(1).alias("once")).groupBy(*_KEY)
                    .agg(F.count("*").alias("holders"), F.max("id").alias("keeper"))
                    .where(F.col("holders") >= min_documents), "shared-lines")
    # Fewer than _BROADCAST_LINES lines can have more holders than this.
    often = (shared.agg(F.sum("holders")).first()[0] or 0) // _BROADCAST_LINES
    verdict = shared.select(*_KEY, "keeper")
    drops = (keys.join(F.broadcast(verdict.where(shared["holders"] > often)), _KEY)
             .unionByName(keys.join(verdict.where(shared["holders"] <= often), _KEY))
             .where("id != keeper").select("id", "print", "position").distinct()
             .groupBy("id", "print").agg(F.sort_array(F.collect_list("position")).alias("drops")))

    lines = F.split("text", "\n")
    dropped = F.coalesce(F.size("drops"), F.lit(0))
    kept = F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, F.col("drops")), "\n"))
    return (plain.join(drops, ["id", "print"], "left")
            .select(id_out("id").alias(id_col), kept.alias("kept_text"), F.size(lines).cast("long").alias("n_lines"),
                    dropped.cast("long").alias("n_dropped")))
