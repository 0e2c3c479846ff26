"""Plain re-statements of what words are, and small document tables with odd rows."""

import os
import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text, lower=False):
    text = text or ""
    if lower:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return WORD.findall(text)


def documents(spark, texts, partitions=3):
    """A documents table; ``texts`` holds texts or (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", f"s{(i or 0) % 3}", None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)


def made_up_texts(seed=1, n=60, vocabulary=400, longest=300):
    """Random texts (made up for the tests) with copies, near copies and shared passages."""
    rng = random.Random(seed)
    names = ["w" + "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(vocabulary)]
    passage = [rng.choice(names) for _ in range(70)]
    texts = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
            continue
        if texts and kind < 0.45:
            words_of = (rng.choice(texts) or "").split()
            for _ in range(rng.randint(1, 6)):
                if words_of:
                    words_of[rng.randrange(len(words_of))] = rng.choice(names)
        else:
            words_of = [rng.choice(names) for _ in range(rng.randint(0, longest))]
        if kind > 0.7:
            at = rng.randint(0, len(words_of))
            words_of[at:at] = passage[rng.randint(0, 15):]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\t "]) for w in words_of))
    return texts + [None, "", "   \n", "one", "One", "a b c d", "a b c d e", "A b c d e"]


def data_root():
    return os.environ["TEST_DATA_DIR"]
