"""Small corpora made up for the tests, with the odd rows that operators must bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, runs string, row int"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    """``n`` invented words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(3, 7))) for _ in range(n))


def corpus(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang), with extra columns that operators use names of."""
    full = [(*x, *(None,) * (3 - len(x)), "made-up", len(x[1] or ""), -1, "x", 7) for x in rows]
    return spark.createDataFrame(full, SCHEMA)


SHARED = prose(1, 60)
ODD = [(1, SHARED), (1, SHARED), (None, "Head " + SHARED + "\n\tend"), (2, None), (3, ""), (4, " \n "), (5, "12 % 34"),
       (6, prose(2, 20_000)), (7, "one two"), (8, "é" * 5000), (None, None), (-9, "Ａ b\x1cc <|endoftext|> It's 3")]
