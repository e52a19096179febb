"""The schedule of a mix, compared with the same one made slot by slot."""

from __future__ import annotations

import random
from math import ceil, floor

from chatterlens.llm.mixing import GOLDEN, measured, mix, schedule

from tests.llm.conftest import DOCS, sentence


def _slot_by_slot(targets, block):
    """Slots of a golden-ratio schedule: {slot: (source, turn)}."""
    total, need, turns, slots = sum(targets), [ceil(t / block) for t in targets], [0] * len(targets), {}
    for slot in range(ceil(total / block)):
        point = (slot * GOLDEN - floor(slot * GOLDEN)) * total
        own = next(k for k in range(len(targets)) if point < sum(targets[: k + 1]))
        if turns[own] < need[own]:
            slots[slot] = (own, turns[own])
            turns[own] += 1
    return slots, need


def test_schedule_matches_one_made_slot_by_slot(spark):
    targets, block = [40_000.0, 1_000.0, 0.0, 700_000.0, 260_123.0], 10
    sources = spark.createDataFrame(list(enumerate(targets)), "source_no int, target double")
    rows = schedule(sources, block).collect()
    slots, need = _slot_by_slot(targets, block)
    last = ceil(sum(targets) / block)
    assert {r.slot: (r.source_no, r.turn) for r in rows if r.slot < last} == slots
    assert len({r.slot for r in rows}) == len(rows)
    assert sorted((r.source_no, r.turn) for r in rows) == [(k, t) for k, n in enumerate(need) for t in range(n)]


def test_pieces_fill_the_mix_without_overlap(spark):
    rng = random.Random(14)
    docs = spark.createDataFrame([(k, sentence(rng, rng.randint(0, 150)), None, rng.choice(["a", "b", None]), None, None, None) for k in range(300)], DOCS)
    _, pieces = mix(measured(docs), block=64)
    rows = sorted(pieces.collect(), key=lambda r: r.place)
    assert all(a.place + a.n_words <= b.place for a, b in zip(rows, rows[1:]))
    assert all(r.place // 64 == (r.place + r.n_words - 1) // 64 == r.slot for r in rows)
    owner = {r.slot: r.source_no for r in rows}
    assert all(owner[r.slot] == r.source_no for r in rows)
    # The pieces of a document follow each other from its first word on, once for every pass.
    times = {}
    for r in rows:
        assert r.first_word == times.get((r.doc_id, r["pass"]), 0)
        times[r.doc_id, r["pass"]] = r.first_word + r.n_words
