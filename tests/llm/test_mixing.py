import random
from fractions import Fraction

import pytest

from farelake.llm.mixing import for_all, in_mixed_order, mix_sources, schedule

from .helpers import DOCUMENTS, documents


def check_shares(weights, length):
    """No source is a block off its exact share after any of the first ``length`` slots."""
    total, got = sum(map(Fraction, weights)), [0] * len(weights)
    placed = schedule(weights, [int(Fraction(w) * length / total) + 2 for w in weights])
    for t, (source, block, slot) in enumerate(placed[:length], 1):
        assert (slot, block) == (t - 1, got[source])
        got[source] += 1
        if length < 2000 or t % 97 == 0:
            assert all(abs(g - w * t / float(total)) < 1 + 1e-9 for g, w in zip(got, weights))
    return got


@pytest.mark.parametrize("seed", range(20))
def test_no_source_is_a_block_off_its_share(seed):
    rng = random.Random(seed)
    check_shares([rng.random() ** 3 + 1e-6 for _ in range(rng.randint(1, 30))], 500)


def test_shares_hold_on_long_schedules_and_with_many_sources():
    assert check_shares([90, 10], 50_000) == [45_000, 5_000]
    check_shares([2 ** 0.5, 1, 3 ** 0.5], 50_000)
    assert check_shares([500] + [1] * 1000, 1500)[0] == 500


def test_sources_without_a_weight_share_one_slot_per_period():
    assert for_all([999, 0, 0], 1000) == [999, 0.5, 0.5]
    assert for_all([0, 0], 1000) == [1, 1]


def source_rows(spark):
    """Made-up documents of 100 characters: one source holds nine tenths."""
    rows = [(i, "x" * 100, "en", "big" if i % 10 else "small", 100) for i in range(4000)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_every_prefix_has_the_target_mix_until_a_source_ends(spark):
    mixed = mix_sources(source_rows(spark), {"big": 3, "small": 1}, block_chars=1000, rows_in_bucket=100)
    rows = sorted(mixed.selectExpr("row.doc_id", "row.source", "block", "slot").collect(), key=lambda r: r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(4000))
    blocks = sorted({(r.slot, r.source) for r in rows})
    assert len(blocks) == 400 == len({slot for slot, _ in blocks})
    last_small = max(slot for slot, source in blocks if source == "small")
    small = 0
    for t, (slot, source) in enumerate(blocks, 1):
        if slot <= last_small:
            small += source == "small"
            assert abs(small - t / 4) < 1.01
    assert small == 40


def test_null_sources_texts_and_extra_columns(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None), (4, "")]).selectExpr(
        "doc_id", "text", "lang", "nullif(source, 's1') as source", "n_chars", "1 as slot", "'x' as number", "2 as row")
    out = in_mixed_order(docs)
    assert out.schema == docs.schema
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))
    assert mix_sources(docs, {}).count() == 4
    assert in_mixed_order(documents(spark, [])).count() == 0
