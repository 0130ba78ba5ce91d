import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, print string, slice int"


def made_up_documents(seed: int = 3, n: int = 240) -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, junk, nulls and one long text.

    The last columns are there to clash with names that operators use inside.
    """
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeiou", k=rng.randint(1, 9))) for _ in range(400)] + ["Été", "ñandú", "漢字"]
    passage = rng.choices(vocabulary, k=40)
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "one two three", "a\x0bb\x0cc\x1cd e"]
    while len(texts) < n:
        words = rng.choices(vocabulary, k=rng.choice([5, 14, 60, 200]))
        kind = rng.random()
        if kind < 0.2:
            words[3:3] = passage[rng.randint(0, 15):]
        elif kind < 0.3:
            words = words[:8] * 6
        text = "".join(w + rng.choice([" ", " ", " ", "\n", "  ", ". "]) for w in words)
        if kind > 0.9:
            text = text.replace(" ", "### $")
        texts.append(text)
        if kind > 0.75:
            texts += [text.upper() if text.isascii() else text, text + " tail"] * rng.randint(1, 3)
    texts.append(" ".join(rng.choices(vocabulary, k=20_000)))
    sources = [None, "s1", "s2", "s3", "s3", "s3", "s3", "Z", "é"]
    return [(i * 7 % 10_007, t, "en", rng.choice(sources), len(t or ""), "x", "y", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_documents()


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(autouse=True, scope="session")
def small_batches(spark):
    """Make Python workers see several Arrow batches even on small tables."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
