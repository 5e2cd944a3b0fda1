"""Small tables for the operators' tests. All texts are made up for them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, schema=SCHEMA, source=lambda i: f"s{i % 3}"):
    """One document per text; a text may come as (doc_id, text)."""
    rows = [text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", source(n), None if t is None else len(t)) for n, (i, t) in enumerate(rows)], schema)


def odd_texts(seed=5):
    """Null, empty, blank and very long texts, repeated rows and ids, and near copies."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "délta", "x", "the", "of", "and", "omega", "Zeta", "ключ", "pi", "rho", "tau"]
    make = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    base = make(120).split(" ")
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 120, 9)]
    loose = [" ".join(w if rng.random() > 0.04 else "other" for w in base) for _ in range(25)]
    plain = [make(rng.randrange(1, 60)) for _ in range(40)]
    odd = [None, None, "", "", " \n\t ", "word", "two words", "Word", make(30_000), "\n\n", "a\nb\nA line that repeats often\n", "x\n  a LINE that repeats often\t\nx"]
    return [" ".join(base), *near, *loose, *plain, plain[0], plain[0], *odd, (3, make(20)), (3, near[0]), (None, near[1]), (None, None)]


def rows(df):
    return [tuple(row) for row in df.collect()]
