"""The run-length index against plain suffix comparisons."""

from __future__ import annotations

import numpy as np
import pytest

from fareline.llm.run_index import build_index, matching_statistics, suffix_array


def bytes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def samples() -> list[str]:
    rng = np.random.default_rng(3)
    out = ["", "a", "aa", "banana", "a" * 300, "ab" * 200, "abcabcabcx" * 9]
    for letters in (2, 3, 26):
        for _ in range(20):
            piece = "".join(chr(97 + c) for c in rng.integers(0, letters, rng.integers(1, 60)))
            out.append(piece + "".join(chr(97 + c) for c in rng.integers(0, letters, 9)) + piece * int(rng.integers(0, 4)))
    return out


@pytest.mark.parametrize("text", samples())
def test_index_of_a_text(text):
    order = suffix_array(bytes_of(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    index = build_index(bytes_of(text))

    def shared(i: int, j: int) -> int:
        return next((k for k, (x, y) in enumerate(zip(text[i:], text[j:])) if x != y), len(text) - max(i, j))

    longest = [max((shared(i, j) for j in range(len(text)) if j != i), default=0) for i in range(len(text))]
    assert matching_statistics(index).tolist() == longest


def test_text_comes_back_from_its_runs():
    text = "the cat and the dog and the cat " * 5
    index = build_index(bytes_of(text))
    column = np.repeat(index.symbols, np.diff(np.append(index.starts, index.size)))
    assert len(index.symbols) < len(text) / 3
    # the transform of the text with an end sign: the row of the whole suffix "" comes first
    column = np.concatenate([[ord(text[-1])], np.where(column == 256, -1, column)])
    step = np.argsort(np.argsort(column, kind="stable"), kind="stable")
    row, back = 0, []
    for _ in text:
        back.append(chr(column[row]))
        row = step[row]
    assert "".join(reversed(back)) == text
