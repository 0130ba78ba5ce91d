"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.storage import id_in, id_out, settle
from gridlens.llm.words import words

_SLICES = 1024


def cycling_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Deal ``weights`` in turn to the sources in order of their names."""
    turn = (F.row_number().over(W.orderBy("source")) - 1) % len(weights)  # one row per source
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))


def targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Share the size of all sources by weight, none above ``max_repeats`` times its own size.

    What a capped source can't take is shared again by weight, which fills every
    source to one level: ``least(cap, level * weight)``. With the sources in order
    of cap over weight, the level is what the sources before leave, over the weights
    from there on, at the first source that this doesn't fill to its cap.
    """
    full = F.col("source_size") * max_repeats / F.col("weight")
    order = W.orderBy(full, "source")  # one row per source
    everything = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = (F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.col("source_size") * max_repeats).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    level = left / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    return (sources.withColumn("level", F.when(level <= full, level))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least((F.col("source_size") * max_repeats).cast("double"),
                                          F.col("level") * F.col("weight")))
            .drop("level"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: int = 3,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Choose how often each document enters a mix as large as the input.

    Each source sends its documents in a fixed random order, up to ``max_repeats``
    times over. The virtual finish time of a copy is the number of words its source
    has sent by then over the source's target. All copies are sorted by finish time,
    range by range, and the mix ends where it holds as many words as the input, so
    every source comes within about a document of its target.

    Returns one row per input row: ``id_col``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``copies``. Null texts have no
    words; a null source is a source of its own, last in the order of names. The same
    rows give the same mix.
    """
    source = F.coalesce(F.concat(F.lit("0"), F.col(source_col)), F.lit("1"))
    sizes = settle(documents.select(id_in(id_col).alias("id"), source.alias("source"),
                                    F.size(words(F.col(text_col))).cast("long").alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = settle(targets(cycling_weights(totals, weights), max_repeats), "targets")
    budget = shares.agg(F.sum("source_size")).first()[0] or 0

    # Words sent so far: over slices of a source's order, then within the slice. That
    # spreads the largest source over many tasks.
    sent = (sizes.withColumn("turn", F.xxhash64(F.lit(seed), "id"))
            .withColumn("slice", F.pmod("turn", F.lit(_SLICES))))
    slices = (sent.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
              .withColumn("before", F.sum("slice_size").over(W.partitionBy("source").orderBy("slice"))
                          - F.col("slice_size")).drop("slice_size"))
    queue = W.partitionBy("source", "slice").orderBy("turn", "id", "size").rowsBetween(W.unboundedPreceding, 0)
    sent = (sent.withColumn("sent", F.sum("size").over(queue))
            .join(slices, ["source", "slice"]).join(shares, "source")
            .withColumn("finish", F.transform(
                F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                lambda k: F.try_divide(k * F.col("source_size") + F.col("before") + F.col("sent"), F.col("target")))))

    copies = (sent.select("id", "size", F.explode("finish").alias("finish"))
              .where(F.col("finish").isNotNull())
              .withColumn("range", F.least(F.floor(F.col("finish") * _SLICES), F.lit(4 * _SLICES))))
    ranges = (copies.groupBy("range").agg(F.sum("size").alias("range_size"))
              .withColumn("earlier", F.sum("range_size").over(W.orderBy("range")) - F.col("range_size")))
    in_range = W.partitionBy("range").orderBy("finish", "id").rowsBetween(W.unboundedPreceding, 0)
    last = (copies.join(F.broadcast(ranges), "range")  # 4 * _SLICES + 1 rows at most
            .where(F.col("earlier") <= budget)
            .withColumn("taken", F.col("earlier") + F.sum("size").over(in_range))
            .where(F.col("taken") <= budget)
            .agg(F.max(F.struct("finish", "id"))).first()[0])
    finish, last_id = last or (-1.0, 0)
    chosen = F.filter("finish", lambda t: (t < finish) | ((t == finish) & (F.col("id") <= last_id)))
    return (sent.withColumn("copies", F.size(chosen))
            .select(id_out("id").alias(id_col), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))
