import random

import pytest

SCHEMA = "doc_id long, text string, source string, size string, kept string, lang string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, copies, near copies, repeated rows, and columns whose names clash."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]

    def text(n):
        return "".join(rng.choice(words) + rng.choice(["  ", "\n", "\t"] + [" "] * 9) for _ in range(n))

    base = [text(n) for n in (3, 9, 40, 80, 150, 400, 5000)]
    near = base[5].split(" ")
    near[len(near) // 2] = "changed"
    passage = text(60)
    texts = base + [base[3], base[3], " ".join(near), text(30) + passage, passage + text(30), text(20) + passage,
                    None, "", "   \n ", "same line here again\n" * 12, "x" * 50_000, base[4] + "\n" + base[4]]
    rows = [(i * 3, t, rng.choice(["a", "b", "É", None]), "size", "kept", "en") for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, base[2], "a", None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
