"""Score documents by stupid backoff against n-gram counts of the whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import id_in, id_out, settle
from gridlens.llm.words import WordTable, text_chunks

_GRAM = "row long, id long, n int, gram long, times long, places array<int>"
# At most this many n-grams travel by broadcast (16 bytes each): those of the most documents.
_BROADCAST_GRAMS = 500_000


def _explode(order: int):
    """One row per document and distinct n-gram: how often and at which words it ends.

    The n-gram of no words stands for the document itself and occurs once per word.
    """
    def run(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            for rows, texts in text_chunks([batch.select(["row", "text"])], 1 << 20):
                at = np.searchsorted(batch["row"].to_numpy(), rows)
                table = WordTable(texts)
                yield _rows(rows, ids[at], 0, np.arange(len(rows)), np.zeros(len(rows), np.int64),
                            np.diff(table.first)[:len(rows)], np.zeros(0, np.int64), np.zeros(len(rows), np.int64))
                for n in range(1, order + 1):
                    start = np.flatnonzero(table.whole(n))
                    owner, gram = table.text[start], table.runs(n)[start].view(np.int64)
                    by = np.lexsort((gram, owner))
                    owner, gram, place = owner[by], gram[by], (start - table.first[table.text[start]] + n - 1)[by]
                    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (gram[1:] != gram[:-1])][:len(by)])
                    times = np.diff(np.r_[first, len(by)])
                    yield _rows(rows, ids[at], n, owner[first], gram[first], times, place, times)
    return run


def _rows(rows, ids, n, owner, gram, times, places, sizes) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(places, pa.int32()))
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[owner]), pa.array(ids[owner]), pa.array(np.full(len(owner), n, np.int32)), pa.array(gram),
         pa.array(times, pa.int64()), lists], ["row", "id", "n", "gram", "times", "places"])


def _sum(order: int, discount: float):
    """Add up the scores of all words from the n-grams that other documents have too."""
    def score(words: int, every: int, found: list[dict]) -> float:
        elsewhere = np.zeros((order + 1, words + 1), np.int64)  # by n and place; one place more for the start
        elsewhere[0] = max(every, 1)
        for gram in found:
            elsewhere[gram["n"], np.array(gram["places"], np.int64) + 1] = gram["elsewhere"]
        longest = np.minimum(order, np.arange(words) + 1)
        log = longest * np.log(discount) - np.log(max(every, 1))  # a word found nowhere else
        for n in range(1, order + 1):
            seen = np.flatnonzero(elsewhere[n, 1:])
            before = elsewhere[n - 1, seen]
            log[seen] = np.log(elsewhere[n, seen + 1] / before) + (longest[seen] - n) * np.log(discount)
        return float(log.sum())

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 100):
                part = batch.slice(lo, 100)
                values = [score(*r) for r in zip(*(part[c].to_pylist() for c in ("n_words", "every", "found")))]
                yield pa.RecordBatch.from_arrays([part["id"], part["n_words"], pa.array(values, pa.float64())], ["id", "n_words", "log_score"])
    return run


def backoff_scores(documents: DataFrame, order: int = 2, discount: float = 0.4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every document by how usual its words are, given the words before, in all others.

    Stupid backoff: a word scores the count of its longest known n-gram over the count of
    that n-gram's history, times ``discount`` for every word of history given up. Counts
    cover the whole corpus less the document itself, else each text would vouch for itself;
    a word found nowhere else scores as one occurrence, discounted once more.

    Texts explode into one row per distinct n-gram. Their counts are summed by hash, and the
    table of n-grams that several documents share is joined back to the exploded rows: the
    most frequent ones by broadcast, as a single key could hold a row of every document, and
    all others by hash. Each document then adds up its words.

    Returns one row per input row: ``id_col``, ``n_words``, ``log_score`` (natural log, summed)
    and ``mean_log_score`` (null without words). A null text has no words. The input is read
    three times, so pass a stored table.
    """
    plain = documents.select(F.monotonically_increasing_id().alias("row"), id_in(id_col).alias("id"),
                             F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    grams = plain.mapInArrow(_explode(order), _GRAM)
    counts = settle(grams.groupBy("n", "gram").agg(F.sum("times").alias("total"), F.count("*").alias("holders"))
                    .where("holders > 1 OR n = 0"), "gram-counts")
    # Fewer than _BROADCAST_GRAMS n-grams can have more holders than this.
    often = (counts.agg(F.sum("holders")).first()[0] or 0) // _BROADCAST_GRAMS
    frequent = (F.col("holders") > often) | (F.col("n") == 0)
    key = ["n", "gram"]
    known = (grams.join(F.broadcast(counts.where(frequent).drop("holders")), key)
             .unionByName(grams.join(counts.where(~frequent).drop("holders"), key))
             .withColumn("elsewhere", F.col("total") - F.col("times")).where("elsewhere > 0 OR n = 0"))
    of_document = F.col("n") == 0
    found = known.groupBy("row", "id").agg(
        F.max(F.when(of_document, F.col("times"))).alias("n_words"), F.max(F.when(of_document, F.col("elsewhere"))).alias("every"),
        F.collect_list(F.when(~of_document, F.struct("n", "places", "elsewhere"))).alias("found"))
    scores = found.select("id", "n_words", "every", "found").mapInArrow(_sum(order, discount), "id long, n_words long, log_score double")
    return scores.select(id_out("id").alias(id_col), "n_words", "log_score",
                         F.try_divide("log_score", "n_words").alias("mean_log_score"))
