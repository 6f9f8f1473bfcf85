"""Periodic runs against a search of every period at every word."""

import random
import re

import numpy as np

from barforge.llm.periodic_runs import add_periodic_runs


def all_runs(words):
    """Every run by comparing all words at all distances."""
    n, runs = len(words), {}
    for p in range(1, n // 4 + 1):
        a = 0
        while a < n - p:
            b = a
            while b < n - p and words[b] == words[b + p]:
                b += 1
            if b + p - a >= max(6, 4 * p):
                runs.setdefault((a, b + p), p)  # smaller periods come first
            a = b + 1
    return sorted((a, b - a, p) for (a, b), p in runs.items()
                  if not any(q < p and p % q == 0 and c <= a and b <= d for (c, d), q in runs.items()))


def made_texts():
    rng = random.Random(11)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "x y " * 400, "é　b " * 9]
    for size in (2, 3, 8, 50):
        pool = [f"w{i}" for i in range(size)]
        for n in (5, 30, 90, 300):
            for _ in range(6):
                words = []
                while len(words) < n:
                    phrase = [rng.choice(pool) for _ in range(rng.randint(1, n // 3))]
                    words += phrase * rng.choice([1, 1, 2, 3, 4, 5, 9])
                    words += words[-len(phrase):][:rng.randint(0, len(phrase))]
                texts.append(rng.choice([" ", "\n", " \t"]).join(words[:3 * n]))
    nested = (["a"] * 9 + ["b"]) * 6 + ["c"]
    return texts + [" ".join(nested * 5), " ".join(["again"] * 30_000), " ".join([f"n{i}" for i in range(999)] * 5)]


def test_runs_and_collapsed_text(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "old", 7) for i, t in enumerate(texts + texts[5:7])],
                                 "doc_id long, text string, periodic string, runs int").repartition(3)
    got = add_periodic_runs(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = [tuple(r) for r in row["periodic"]["runs"]]
        if len(words) < 4000:
            assert runs == all_runs(words), row["doc_id"]
        else:
            assert len(runs) == 1 and runs[0][:2] == (0, len(words))
        dropped = {i for a, n, p in runs for i in range(a + p, a + n)}
        assert row["periodic"]["n_words"] == len(words)
        assert row["periodic"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert add_periodic_runs(docs.limit(0)).count() == 0


def test_phrase_that_repeats_at_every_scale():
    from barforge.llm.periodic_runs import find_runs

    for period in (4, 7, 8, 31, 64, 100, 513):
        phrase = np.random.default_rng(period).integers(1, 1 << 60, period, dtype=np.uint64)
        codes = np.concatenate([phrase[:0], np.tile(phrase, 5)[:4 * period]])
        assert find_runs(codes, len(codes)).tolist() == [[0, 4 * period, period]]
        assert not len(find_runs(codes[:-1], len(codes) - 1))
