"""Small tables with odd rows. All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, bits long, shard int, key long, hash long"


def odd_texts(seed: int = 0, n: int = 120) -> list[str | None]:
    """Texts with shared passages, copies, repeats, blanks, odd white space and very long ones."""
    rnd = random.Random(seed)
    words = ["the", "of", "Übung", "and", "tree", "House,", "red", "x", "été", "in", "one.", "two"] + [f"w{i}" for i in range(300)]
    passage = [rnd.choice(words) for _ in range(40)]
    texts: list[str | None] = [None, "", " ", "\n\t", "one", "a b c", "\x1c\x85 x", "the " * 400, " ".join(rnd.choice(words) for _ in range(30_000))]
    while len(texts) < n:
        own = [rnd.choice(words) for _ in range(rnd.randrange(5, 200))]
        if rnd.random() < 0.4:
            own[5:5] = passage[: rnd.randrange(10, 40)]
        texts.append(rnd.choice([" ", " ", "\n", "  "]).join(own))
        if rnd.random() < 0.2:
            texts.append(texts[rnd.randrange(len(texts))])
    return texts


def documents(spark, texts, first: int = 0):
    """A documents table with columns that operators also use inside; ids start at ``first``."""
    rows = [(i + first, t, None, "a", None if t is None else len(t), 0.5, 1, 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)
