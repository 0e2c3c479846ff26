import random

import pytest

from farelake.llm.line_dedup import drop_repeated_lines, without_repeated_lines

from .helpers import documents, words


def by_hand(rows, percent=85, least=5):
    lines = [(doc, i, line, set(words(line))) for doc, text in rows if text is not None for i, line in enumerate(text.split("\n"))]
    gone = set()
    for k, (doc, i, _, w) in enumerate(lines):
        if w and any(w == v or min(len(w), len(v)) >= least and 100 * len(w & v) >= percent * len(w | v) for *_, v in lines[:k]):
            gone.add((doc, i))
    return {doc: (None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in gone)) for doc, text in rows}


def made_up_lines(seed):
    """Made-up texts whose lines are copied and edited."""
    rng = random.Random(seed)
    names = [f"w{i}" for i in range(80)] + ["the"] * 20
    lines, texts = [[rng.choice(names) for _ in range(20)]], []
    for _ in range(60):
        text = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(lines)) if rng.random() < 0.6 else [rng.choice(names) for _ in range(rng.randint(0, 30))]
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                if line:
                    line[rng.randrange(len(line))] = rng.choice(names)
            lines.append(line)
            text.append(" ".join(line) + rng.choice(["", " ", "\t"]))
        texts.append("\n".join(text))
    return texts + [None, "", "\n\n"]


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_equal_all_pairs(spark, seed):
    rows = list(enumerate(made_up_lines(seed)))
    got = drop_repeated_lines(documents(spark, rows)).selectExpr("row.doc_id", "kept_text", "n_lines", "n_removed").collect()
    expected = by_hand(rows)
    assert {r.doc_id: r.kept_text for r in got} == expected and len(got) == len(rows)
    assert any(r.n_removed for r in got)
    for r in got:
        assert r.n_lines == (0 if rows[r.doc_id][1] is None else rows[r.doc_id][1].count("\n") + 1)


def test_short_lines_go_when_they_repeat_exactly(spark):
    docs = documents(spark, [(1, "Menu\n\nfirst text"), (2, "Menu\n\nsecond text\n Menu"), (3, "Menu bar\nfirst")])
    out = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert out == {1: "Menu\n\nfirst text", 2: "\nsecond text", 3: "Menu bar\nfirst"}


def test_repeated_rows_null_ids_and_extra_columns(spark):
    line = "one two three four five six"
    docs = documents(spark, [(2, line), (2, line), (3, f"{line}\nshort line"), (None, None), (4, f"x\n{line} \n{line}")])
    docs = docs.selectExpr("*", "1 as row", "'a' as key", "2 as id", "3 as gone")
    out = without_repeated_lines(docs)
    assert out.schema == docs.schema
    assert sorted((str(r.doc_id), r.text) for r in out.collect() if r.text) == [("2", line), ("2", line), ("3", "short line"), ("4", "x")]
    assert without_repeated_lines(documents(spark, [])).count() == 0
