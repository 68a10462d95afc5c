"""Removal of repeated passages against a plain count of all strings."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from fareline.llm import repeats

SCHEMA = "doc_id long, text string, spans int, key string"


def plain_removal(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for doc, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if text else 0
        out.append((doc, bytes(b for b, g in zip(text, gone) if not g), len(text), int(gone.sum()), runs))
    return sorted(out, key=str)


def removed(spark, rows: list[tuple], length: int) -> list[tuple]:
    table = spark.createDataFrame([(*r, 1, "other column") for r in rows], SCHEMA)
    found = repeats.without_repeats(table, length).collect()
    return sorted(((r["doc_id"], bytes(r["text"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found), key=str)


def passages(seed: int) -> list[tuple]:
    """Texts that share passages in varied surroundings, with copies and changed letters."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 6, rng.integers(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(int(rng.integers(5, 60))) for _ in range(6)]
    rows = []
    for i in range(150):
        parts = [prose(int(rng.integers(0, 25))) if rng.random() < 0.5 else shared[rng.integers(0, 6)] for _ in range(int(rng.integers(1, 6)))]
        text = " é ".join(parts)
        if i % 3 == 0 and text:
            at = int(rng.integers(0, len(text)))
            text = text[:at] + "X" + text[at + 1 :]
        rows.append((i, text))
    return rows + [(200 + i, rows[i][1]) for i in range(0, 20, 4)]


@pytest.mark.parametrize("most", [1024, 3])
def test_removal_equals_a_plain_count(spark, monkeypatch, most):
    """With few stretches allowed for each seed, most go through longer seeds."""
    monkeypatch.setattr(repeats, "MOST_STRETCHES", most)
    rows = passages(most)
    assert removed(spark, rows, 50) == plain_removal(rows, 50)


def test_crowded_seeds_take_three_passes_at_most(spark, monkeypatch):
    """Texts that differ in one word share all other seeds, whatever the length of these."""
    monkeypatch.setattr(repeats, "MOST_STRETCHES", 1)
    passes, search = [], repeats.repeated_stretches
    monkeypatch.setattr(repeats, "repeated_stretches", lambda texts, length, seed, parts: passes.append(seed) or search(texts, length, seed, parts))
    rng = np.random.default_rng(5)
    before, after = ("".join(chr(97 + c) for c in rng.integers(0, 26, 400)) for _ in range(2))
    rows = [(i, f"{before} {i:04d} {after}") for i in range(30)]
    assert removed(spark, rows, 200) == plain_removal(rows, 200)
    assert passes == [32, 116, 200]


def test_odd_texts(spark):
    """Missing, empty, periodic, very long and repeated texts, and rows without an id."""
    long = "".join(chr(97 + c) for c in np.random.default_rng(1).integers(0, 26, 300_000))
    rows = [(1, None), (2, ""), (3, "a" * 500), (4, "ab" * 300), (5, "short"), (5, "short"), (6, "x" * 49), (7, "ä" * 25), (8, "ä" * 26)]
    rows += [(None, long), (None, "before " + long[100_000:100_080] + " after"), (9, "once only " + "0123456789" * 4 + "abcdefg")]
    assert removed(spark, rows, 50) == plain_removal(rows, 50)
    assert removed(spark, [], 50) == []
