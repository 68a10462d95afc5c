"""The language model against one that keeps all counts in dictionaries."""

import zlib
from collections import Counter

import numpy as np
import pytest

from fareline.llm.scoring import PRIOR, packed_counts, score_documents, unpacked_counts

SCHEMA = "doc_id long, text string"


def tokens(text):
    return [*(text or "").lower().split(), None]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def plain_scores(rows):
    """log10 probability of each text and the model's probability of a word after a context."""
    counts = Counter()
    for doc_id, text in rows:
        if not is_held_out(doc_id):
            words = tokens(text)
            counts.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    singles = [n for gram, n in counts.items() if len(gram) == 1]

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (sum(singles) + 0.5 * (len(singles) + 1))
        return (counts[gram] + PRIOR * chance(gram[1:])) / (counts[gram[:-1]] + PRIOR)

    def score(text):
        words = tokens(text)
        return sum(np.log10(chance(tuple(words[max(0, i - 2) : i + 1]))) for i in range(len(words)))

    return [score(text) for _, text in rows], chance


def made_up_rows():
    """Texts drawn at random for the test, with odd ones among them."""
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(f"W{w}" for w in draw.zipf(1.5, draw.integers(0, 60)) if w < 500)) for i in range(60)]
    return [*rows, (60, None), (61, ""), (62, " \n"), (None, "W1 W2"), (None, None), rows[1], rows[1], (63, "w1 w2 w3 " * 3000)]


def test_scores_equal_a_model_that_keeps_all_counts(spark):
    rows = made_up_rows()
    got = score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3).cache()).collect()
    expected, chance = plain_scores(rows)
    assert len(got) == len(rows)
    by_id = {doc_id: (score, text) for (doc_id, text), score in zip(rows, expected) if doc_id is not None}
    for r in got:
        if r.doc_id is not None:
            score, text = by_id[r.doc_id]
            assert r.held_out == is_held_out(r.doc_id)
            assert r.n_tokens == len(tokens(text))
            assert r.score == pytest.approx(score, abs=0.03 * r.n_tokens)  # a probability takes one byte
    vocabulary = {w for _, text in rows for w in tokens(text)}
    assert sum(chance(("w1", "w2", w)) for w in vocabulary) == pytest.approx(1, abs=0.01)


def test_a_rare_triple_counts_in_a_corpus_of_any_size(spark):
    learnt = [i for i in range(100) if not is_held_out(i)]
    asked = next(i for i in range(100) if is_held_out(i))
    pair = [(learnt[0], "one rare phrase"), (asked, "one rare phrase")]
    for others in (10, 2000):
        padding = [(i + 1000, f"filler{i % 7} text{i} here") for i in range(others)]
        got = score_documents(spark.createDataFrame([*pair, *padding], SCHEMA)).where(f"doc_id = {asked}").first()
        # each of the two words with a known context gains at least a thirty-third
        assert got.score > got.base_score + 0.5


def test_counts_survive_packing():
    keys = np.sort(np.random.default_rng(5).integers(0, 1 << 63, 1000, dtype=np.uint64))
    for k in (keys, keys[:0], keys[:1]):
        back, counts = unpacked_counts(packed_counts(k, np.arange(len(k))))
        assert back.tolist() == k.tolist() and counts.tolist() == list(range(len(k)))
