"""Quality rules for documents, judged in the light of their host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import settle
from gridlens.llm.words import words

_WINDOW = 5


def _run_hashes(w: Column) -> Column:
    """Hash of the five words from each position."""
    return F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - (_WINDOW - 1), F.lit(0))),
                       lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, _WINDOW)]))


def text_signals(documents: DataFrame, text_col: str, keep: list[Column]) -> DataFrame:
    """Counts over the whole text: words, their characters, symbols, repeated lines and words.

    ``n_repeat_words`` counts the words that lie in a run of five words found twice or
    more in the text. Runs are compared by a 64-bit hash within one text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Each step refers to the arrays of the one before more than once, so that
    # Spark computes them once per row.
    step = documents.select(*keep, text.alias("_text"), words(F.col(text_col)).alias("_words"), lines.alias("_lines"))
    step = step.select(
        *[F.col(c) for c in step.columns if c[0] != "_"],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.octet_length("_text") - F.octet_length(F.regexp_replace("_text", "[#*$%&|<>]+", "")))
        .cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _run_hashes(F.col("_words")).alias("_runs"))
    placed = F.sort_array(F.transform("_runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    plain = [c for c in step.columns if c[0] != "_"]
    step = step.select(*plain, F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed).alias("_placed"))
    again = F.filter("_placed", lambda x, i: (
        F.coalesce(F.get(F.col("_placed"), i - 1)["run"] == x["run"], F.lit(False))
        | F.coalesce(F.get(F.col("_placed"), i + 1)["run"] == x["run"], F.lit(False))))
    step = step.select(*plain, F.sort_array(F.transform(again, lambda x: x["at"])).alias("_at"))
    covered = F.aggregate(
        F.transform("_at", lambda x, i: F.least(F.coalesce(F.get(F.col("_at"), i + 1) - x, F.lit(_WINDOW)),
                                                F.lit(_WINDOW))),
        F.lit(0), lambda total, x: total + x)
    return step.select(*plain, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _exceeds(symbols: float, dup_lines: float) -> Column:
    return ((F.col("n_symbols") > symbols * F.col("n_words"))
            | (F.col("n_dup_lines") > dup_lines * F.col("n_lines")))


def judge_documents(documents: DataFrame, suspect_rate: float = 0.3, id_col: str = "doc_id",
                    text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Judge each document by its own text and by how often its host fails the rules.

    A document fails the base rules if it has under 10 words, or if over 20 % of its
    words lie in repeated runs of five words. It fails the strict rules if symbols
    outnumber a tenth of its words, or if over 30 % of its lines are repeats.

    The failure rate of a host is shrunk towards that of all hosts by a beta prior
    fitted to the hosts' rates (method of moments), so a host with few documents is
    not condemned by one of them. On hosts above ``suspect_rate`` the strict rules
    decide; elsewhere a document is let off unless it exceeds one symbol per word or
    70 % repeated lines. A document that passes all rules stays, whatever its host.

    Returns one row per input row: ``id_col``, the counts, ``base_failed``, ``kept``,
    ``host_rate`` and ``host_suspect``. Null texts have no words and fail; documents
    without a host share one.
    """
    host = F.coalesce(F.concat(F.lit("0"), F.col(host_col)), F.lit("1"))
    signals = text_signals(documents, text_col, [F.col(id_col).alias("id"), host.alias("host")])
    base = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    judged = settle(signals.withColumn("base_failed", base)
                    .withColumn("strict_failed", F.col("base_failed") | _exceeds(0.1, 0.3))
                    .withColumn("lenient_failed", F.col("base_failed") | _exceeds(1.0, 0.7)), "quality")

    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("strict_failed").cast("long")).alias("failed"))
    mean, spread = hosts.agg(F.avg(F.col("failed") / F.col("n")), F.var_pop(F.col("failed") / F.col("n"))).first()
    mean, spread = mean or 0.0, spread or 0.0
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread else 1e6
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    verdicts = hosts.select("host", rate.alias("host_rate"), (rate > suspect_rate).alias("host_suspect"))
    return (judged.join(verdicts, "host")
            .withColumn("kept", ~F.when(F.col("host_suspect"), F.col("strict_failed")).otherwise(F.col("lenient_failed")))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "host_rate", "host_suspect"))
