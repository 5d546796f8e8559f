"""Made-up rows for the text operators' tests."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
LABELS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("label", T.IntegerType())])


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], DOCUMENTS)


def odd_documents(spark):
    """Null and empty texts, white space, repeated rows, a missing id, a very long text, and columns named like results."""
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id here"), (5, "long words run on " * 20_000), (6, "é 中文 ▁ ß")]
    rows = [(i, t, 7, "was here", [1], "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, score string, items array<int>, found string")


def prose(seed, words=80, vocabulary="ane bor cil dun eth fal gim hon ira jul kel lom mir nod oph pel".split()):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(vocabulary, k=draw.randint(1, 3))) for _ in range(words)).capitalize() + "."
