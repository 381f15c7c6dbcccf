import random

import pytest

ODD_TEXTS = [None, "", " \t\r\n", "é", "a", "12 34", "one two three", "x" * 5000, "word " * 3000,
             "nul\x00 byte and no-break space line", "\U0001f600 \U0001f600"]


@pytest.fixture(scope="session")
def documents(spark):
    """Texts with copies, near copies, shared passages and odd ones, under
    columns whose names operators also use inside; the ids do not follow the order."""
    made = random.Random(3)
    words = lambda n: " ".join(made.choice(["the", "of", "and", "Tree", f"w{made.randrange(300)}", "Éa,", "x"]) for _ in range(n))
    passage, texts = words(60), []
    for size in (1, 2, 5, 12, 40, 150, 600):
        for _ in range(4):
            text = words(size)
            texts += [text, text] + [" ".join(w if made.random() > 0.02 else "new" for w in text.split()) for _ in range(3)]
            texts.append(f"{words(size)} {passage} {words(3)}\n{text[:40]}")
    ids = list(range(len(texts) + len(ODD_TEXTS)))
    made.shuffle(ids)
    rows = [(d, t, made.choice(["en", "fr", None]), "s", 1.5, "x", 0) for d, t in zip(ids, texts + ODD_TEXTS)]
    rows += [rows[3], rows[3], (None, "no id but a few words of text", "en", None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, key string, n long").repartition(5)


@pytest.fixture(scope="session")
def unique_rows(documents):
    """``(doc_id, text)`` of the documents with an id, each once."""
    return sorted({(r["doc_id"], r["text"]) for r in documents.collect() if r["doc_id"] is not None}, key=lambda r: r[0])
