"""Small document tables with the oddities that operators must stand."""

import random

WORDS = ["river", "stone", "walks", "under", "bright", "lamp", "seven", "quiet", "garden", "letter", "window",
         "copper", "evening", "market", "bridge", "yellow", "distant", "music", "paper", "harbour"]


def prose(seed: int, words: int) -> str:
    """Invented prose, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


def documents(spark, texts, extra=False):
    """A documents table of (doc_id, text); ``extra`` adds columns whose names operators use themselves."""
    rows = [(i, t, "s" if i is None or i % 2 else None) for i, t in texts]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    if extra:
        for name in ("key", "rep", "score", "n_tokens", "shard", "slot", "size", "spans", "features", "label"):
            table = table.selectExpr("*", f"'x' AS {name}")
    return table


#: Nulls in every column, an empty text, white space only, one word, repeated rows and a long text.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "word"), (5, prose(1, 90)), (5, prose(1, 90)), (6, prose(2, 60)),
       (7, prose(2, 60)), (None, prose(3, 30)), (8, prose(4, 20_000)), (9, "é中🙂 “quoted” <s> </s>")]
