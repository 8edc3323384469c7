"""Small invented texts for tests, with odd rows."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `first_id` string, `value` string"


def made_up_texts(n: int = 60, seed: int = 5) -> dict[int, str | None]:
    """Texts of random words with exact copies, near copies, shared passages and odd ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeiorst", k=draw.randint(1, 8))) for _ in range(400)]
    prose = lambda k: " ".join(draw.choices(words, k=k))
    passage, texts = prose(70), {}
    for i in range(n):
        text = prose(draw.choice([1, 3, 5, 40, 120, 300]))
        if i % 5 == 4:
            text = texts[draw.randrange(i)] or ""
            if i % 2:
                parts = text.split(" ")
                parts[draw.randrange(len(parts))] = "CHANGED"
                text = " ".join(parts)
        elif i % 7 == 3:
            text = f"{prose(30)}\n{passage}\t{prose(30)}"
        texts[i] = text
    odd = [None, "", " \t\n ", "word", "漢字   é", prose(6000), "a " * 500]
    return texts | dict(enumerate(odd, n))


def documents(spark, texts: dict[int, str | None] | None = None, langs: dict | None = None):
    """A documents table whose extra columns are named like columns that operators use inside."""
    texts = made_up_texts() if texts is None else texts
    rows = [(i, t, (langs or {}).get(i), f"source{i % 4}" if i % 9 else None, len(t or ""), "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)
