"""Small made-up documents for the tests of text operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int, alphabet: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(2, 7))) for _ in range(words))


def documents(spark, texts, source="web", lang="en"):
    """A documents table; ``texts`` holds texts or ``(doc_id, text)`` pairs, in any partitioning."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, lang, source, len(t or "")) for i, t in pairs]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and very long texts, ties, repeated rows and rows without an id."""
    page, long = prose(1, 300), prose(2, 60_000)
    return [
        (1, page), (2, page), (2, page), (3, None), (4, ""), (5, " \n\t"), (6, "one"), (7, "été \U0001f600 <|x|>"),
        (8, long), (9, long[:-200] + prose(3, 40)), (None, page), (None, None), (10, "ab " * 400), (11, "x" * 3000),
    ]
