"""Keep or reject documents by plain text rules and by how a public tokenizer cuts their words.

Ordinary prose of a language is cut into tokens of a fairly steady length
and variety.  Junk is not: symbol noise, shouting and broken encodings give
short tokens or single bytes, and repeated phrases give few different ones.
Rejection bands per language come from documents labelled as good; the fewer
there are, the more the band follows that of the script.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.words import Slice, Words, lines, mix, slices, span_hashes, words
from fareline.sources.files import cut_lineage

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_WORDS = 1 << 20
#: Beyond 2**9 tokens the entropy of prose hardly grows.
ENTROPY_BITS = 9.0

MEASURES = ("chars_per_token", "byte_share", "token_entropy")
FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, chars_per_token double, byte_share double, token_entropy double, script long"

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


#: Script by the first byte of a character; those after 0xE0 and 0xE1 go by the second byte, in blocks of 128 characters.
_SCRIPT = np.zeros(256, np.int64)
for _number, _ranges in enumerate(("AZ az \xc3\xc9", "\xce\xcf", "\xd0\xd4", "\xd5\xd5", "\xd6\xd7", "\xd8\xdb", "\xdc\xdf", "\xe3\xe9", "\xea\xed"), 1):
    for _first, _last in _ranges.split(" "):
        _SCRIPT[ord(_first) : ord(_last) + 1] = _number
_BLOCK = np.arange(10, 74)
_BLOCK[32 + 28 : 32 + 30], _BLOCK[32 + 30 :] = 1, 2  # more Latin and Greek letters
SCRIPTS = 74


def main_scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of the script that most letters of each text belong to; 0 without letters."""
    script = _SCRIPT[data]
    at = np.flatnonzero((data[:-1] == 0xE0) | (data[:-1] == 0xE1))
    script[at] = _BLOCK[(data[at] & 1).astype(np.int64) * 32 + ((data[at + 1] & 0x3F) >> 1)]
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts) * SCRIPTS, np.diff(offsets))
    counts = np.bincount((owner + script)[script > 0], minlength=texts * SCRIPTS)
    return counts.reshape(texts, SCRIPTS).argmax(axis=1)


class WordTokenizer:
    """Tokens of single words, each with a space before it; words seen before are not cut again."""

    def __init__(self, ranks: bytes):
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.length = np.zeros(max(merges.values()) + 1, np.int64)
        self.lone_byte = np.zeros(len(self.length), bool)
        for token, rank in merges.items():
            self.length[rank] = len(token)
            self.lone_byte[rank] = len(token) == 1 and token[0] >= 0x80
        self.clear()

    def clear(self) -> None:
        self.place: dict[int, int] = {}
        self.tokens, self.used = np.zeros(1 << 16, np.uint32), 0
        self.begins = np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        text = (b" " + b" ".join(texts)).decode("utf-8", "replace")
        new = self.encoding.encode_to_numpy(text) if texts else np.zeros(0, np.uint32)
        at = np.cumsum(self.length[new]) - self.length[new]
        first = np.searchsorted(at, np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 0x20))
        while self.used + len(new) > len(self.tokens):
            self.tokens = np.concatenate([self.tokens, np.zeros_like(self.tokens)])
        self.tokens[self.used : self.used + len(new)] = new
        known = len(self.place)
        self.place.update(zip(hashes.tolist(), range(known, known + len(texts))))
        self.begins = np.concatenate([self.begins[:-1], self.used + first[: len(texts)], [self.used + len(new)]])
        self.used += len(new)

    def cut(self, data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in order, and the number of tokens of each word."""
        different, at, back = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.place) + len(different) > CACHED_WORDS:
            self.clear()
        fresh = [i for i, h in enumerate(different.tolist()) if h not in self.place]
        raw = data.tobytes()
        self.learn(different[fresh], [raw[found.starts[i] : found.ends[i]] for i in at[fresh]])
        place = np.fromiter(map(self.place.__getitem__, different.tolist()), np.int64, len(different))[back]
        counts = self.begins[place + 1] - self.begins[place]
        jump = np.repeat(self.begins[place] - (np.cumsum(counts) - counts), counts)
        return self.tokens[jump + np.arange(len(jump))], counts


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry: whether its owner has the hash more than once, and whether an earlier entry had it."""
    _, first, back, count = np.unique(mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    return count[back] > 1, later


def text_features(piece: Slice, tokenizer: WordTokenizer) -> list[np.ndarray]:
    """The columns of ``FEATURES`` for the texts of a slice."""
    data, offsets = piece.data, piece.offsets
    found = words(piece, lower=False)
    texts, n_words = len(offsets) - 1, np.diff(found.bounds)
    owner = np.repeat(np.arange(texts), n_words)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[found.ends] - points[found.starts]

    line = lines(piece)
    line_owner = np.repeat(np.arange(texts), np.diff(line.bounds))
    with_word = np.searchsorted(found.starts, line.ends) > np.searchsorted(found.starts, line.starts)
    line_owner = line_owner[with_word]
    line_hashes = span_hashes(data, line.starts[with_word], line.ends[with_word])
    dup_lines = np.bincount(line_owner[repeated(line_owner, line_hashes)[1]], minlength=texts)

    covered = np.zeros(len(owner), bool)
    if len(owner) > 2:
        h, k = found.hashes, np.uint64(0x9E3779B97F4A7C15)
        windows = mix((h[:-2] * k + h[1:-1]) * k + h[2:])
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        again = whole[repeated(owner[whole], windows[whole])[0]]
        for i in range(3):
            covered[again + i] = True

    tokens, per_word = tokenizer.cut(data, found)
    n_tokens = sums(per_word, found.bounds)
    bounds = np.concatenate([[0], np.cumsum(n_tokens)])
    token_owner = np.repeat(np.arange(texts), n_tokens)
    pair, count = np.unique(token_owner.astype(np.int64) << 32 | tokens, return_counts=True)
    clog = np.bincount(pair >> 32, weights=count * np.log2(count), minlength=texts)
    some = np.maximum(n_tokens, 1)
    bits = np.log2(some)
    entropy = np.where(n_tokens > 1, (bits - clog / some) / np.minimum(np.maximum(bits, 1), ENTROPY_BITS), 1.0)
    word_chars = sums(chars, found.bounds)
    return [
        n_words,
        word_chars,
        sums(_SYMBOL[data], offsets),
        dup_lines,
        sums(covered, found.bounds),
        word_chars / some,
        sums(tokenizer.lone_byte[tokens], bounds) / some,
        entropy,
        main_scripts(data, offsets),
    ]


def with_text_features(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, lang and ``FEATURES`` of every document; a null text counts as empty.

    ``tokenizer_dir`` holds the token ranks (default: the environment's
    TOKENIZER_DIR).  The file is small and is sent to the tasks.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        ranks = f.read()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(ranks)
        for batch in batches:
            parts = [text_features(piece, tokenizer) for piece in slices(batch.column("text"))]
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * len(names)
            arrays = [pa.array(c).cast(pa.float64() if kind == "double" else pa.int64()) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *arrays], names=["doc_id", "lang", *names])

    names, kinds = zip(*(part.split() for part in FEATURES.split(", ")))
    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(measured, "doc_id long, lang string, " + FEATURES)


def base_failed() -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fit_bands(features: DataFrame, labels: DataFrame, tail: float = 0.004, even: int = 20) -> DataFrame:
    """Band per language: what all but a ``tail`` at either end of the good documents keep to.

    The ends are a mean of those of the language and of its main script, which
    weigh the same at ``even`` good documents of the language; with more, the
    script's part falls with the square of their number.  In the same way the
    script's own ends give way to bounds that everything keeps to.
    """
    good = features.where(~base_failed()).join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    ends = [F.percentile_approx(m, F.array(F.lit(tail), F.lit(1 - tail)), 10000).alias(m) for m in MEASURES]
    weight = (F.pow(F.count(F.lit(1)), F.lit(2)) / (F.pow(F.count(F.lit(1)), F.lit(2)) + even**2)).alias("weight")
    own = good.groupBy("lang").agg(weight, F.mode("script", True).alias("script"), *ends).alias("own")
    by_script = good.groupBy("script").agg(weight, *ends).alias("all")
    w, v = F.col("own.weight"), F.col("all.weight")

    def band(m: str) -> Column:
        low, high = F.col(f"all.{m}")[0] * v, F.col(f"all.{m}")[1]
        high = high / v if m == "chars_per_token" else high * v + 1 - v  # the others are shares
        return F.array(*(F.col(f"own.{m}")[i] * w + end * (1 - w) for i, end in enumerate((low, high)))).alias(m)

    return own.join(by_script, F.col("own.script") == F.col("all.script")).select("lang", *map(band, MEASURES))


def judge_documents(docs: DataFrame, labels: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Features and verdict of every document.

    Reads doc_id, text and lang of ``docs``, doc_id and quality of ``labels``.
    ``kept`` is false for documents that fail the plain rules and for those
    outside their language's band of token length, byte tokens or token
    entropy.  For a language without any good labelled document only the plain
    rules count; documents without a language are judged as one more language.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    features = cut_lineage(with_text_features(docs, tokenizer_dir), "text-features")
    bands = cut_lineage(fit_bands(features, labels), "token-bands")
    own = bands.select(F.col("lang").alias("_lang"), F.struct(*MEASURES).alias("_band"))
    judged = features.join(own, features["lang"].eqNullSafe(own["_lang"]), "left")  # one row per language
    band = F.col("_band")
    outside = F.lit(False)
    for m in MEASURES:
        low = F.lit(False) if m == "byte_share" else F.coalesce(F.col(m) < band[m][0], F.lit(False))
        outside = outside | low | F.coalesce(F.col(m) > band[m][1], F.lit(False))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*columns, base_failed().alias("base_failed"), (~base_failed() & ~outside).alias("kept"), *MEASURES)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
