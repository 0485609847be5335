"""Small document tables; all texts and sources are made up for the tests."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, extra=""):
    """texts: (doc_id, text) or (doc_id, text, source)."""
    rows = [(t[0], t[1], "en", t[2] if len(t) > 2 else "a", len(t[1] or "")) for t in texts]
    return spark.createDataFrame(rows, DOCS)


def odd_documents(spark):
    """Null and repeated ids, null, blank and long texts, repeated rows."""
    long = "\n".join(prose(i, 60) for i in range(300))
    return documents(spark, [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "ONE"), (None, "one"), (None, None),
        (6, long), (7, long), (8, long.replace("w1 ", "w2 ", 1)), (9, prose(1, 200)), (9, prose(2, 200)),
        (10, "É é \U0001f600 " + prose(3, 80), None), (11, prose(3, 80), None)])


def clashing(df):
    """The same rows with columns named like those the operators make."""
    from pyspark.sql import functions as F
    names = ["key", "bucket", "turn", "rank", "hash", "bits", "root", "score", "epoch", "fingerprint", "block", "length",
             "start", "held", "word", "host", "path", "rule", "pos", "runs", "tokens", "folded", "place"]
    return df.select("*", *[F.lit("x").alias(n) for n in names])
