import pytest

from farelake.llm.shingle_join import link_near_duplicates

from .helpers import documents, made_up_texts, words


def linked_by_hand(rows, size=5, percent=75):
    sets = []
    for _, text in rows:
        w = words(text, lower=True)
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min((d for d in (least.get(g), doc) if d is not None), default=None)
    return sorted(((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_all_pairs(spark, seed):
    rows = list(enumerate(made_up_texts(seed)))
    got = link_near_duplicates(documents(spark, rows)).collect()
    assert sorted((tuple(r) for r in got), key=str) == linked_by_hand(rows)


def test_chain_of_edits_and_many_copies(spark):
    base = [f"w{i}" for i in range(120)]
    texts = []
    for k in range(40):
        base[(k * 7) % 120] = f"new{k}"
        texts.append(" ".join(base))
    rows = list(enumerate(texts + texts[:5] * 4))
    got = link_near_duplicates(documents(spark, rows)).collect()
    assert sorted((tuple(r) for r in got), key=str) == linked_by_hand(rows)


def test_repeated_rows_null_ids_and_extra_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text), (5, text), (5, "other words than those of the first row"), (None, text), (9, None)]
    got = link_near_duplicates(documents(spark, rows).selectExpr("*", "1 as node", "2 as component_id", "'x' as part")).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([(5, 26, 5), (5, 26, 5), (5, 4, 5), (None, 26, 5), (9, 0, 9)], key=str)


def test_empty_table(spark):
    got = link_near_duplicates(documents(spark, []))
    assert got.columns == ["doc_id", "n_shingles", "component_id"] and got.count() == 0
