"""Judge URLs by glob rules, all at once, with a bit-parallel automaton.

A glob is matched against the whole canonical URL, ``.host/path``.  ``*``
stands for any run without a slash, ``**`` for any run, ``?`` for one byte
other than a slash; all else stands for itself.  Each glob takes as many
bits as it has characters, plus one.  The bits of all globs lie side by side
in 64-bit words, and one shift and two masks per character of the URL move
every glob on at the same time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, rule): a host with all its subdomains, and the start of the path.
HOST_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: (verdict, glob) for URLs that no host rule fits; the first that fits decides.
GLOB_RULES = (
    ("block", "*.spam-farm.*/**"),
    ("block", "*.casino*/**"),
    ("block", "*.ads.*/**"),
    ("block", "**/ads/**"),
    ("block", "**/wp-login*"),
    ("allow", "**"),
)


class GlobAutomaton:
    """Shift-And masks of many globs; ``first_match`` runs them over a batch of strings."""

    def __init__(self, globs: list[str]):
        loops, steps, starts, ends = [], [], [], []
        for glob in globs:
            starts.append(len(steps))
            steps.append(None)
            loops.append("")
            i, raw = 0, glob.encode()
            while i < len(raw):
                if raw[i : i + 2] == b"**":
                    loops[-1], i = "any", i + 2
                elif raw[i : i + 1] == b"*":
                    loops[-1], i = loops[-1] or "part", i + 1
                else:
                    steps.append(raw[i])
                    loops.append("")
                    i += 1
            ends.append(len(steps) - 1)
        self.words = max(1, (len(steps) + 63) // 64)
        self.step = np.zeros((256, self.words), np.uint64)
        self.loop = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        slash = ord("/")
        for place, (char, loop) in enumerate(zip(steps, loops)):
            word, bit = place // 64, np.uint64(1 << place % 64)
            if char == ord("?"):
                self.step[:, word] |= bit
                self.step[slash, word] &= ~bit
            elif char is not None:
                self.step[char, word] |= bit
            if loop:
                self.loop[:, word] |= bit
                if loop == "part":
                    self.loop[slash, word] &= ~bit
        for place in starts:
            self.start[place // 64] |= np.uint64(1 << place % 64)
        self.ends = [(place // 64, np.uint64(1 << place % 64)) for place in ends]

    def first_match(self, texts: list[str]) -> np.ndarray:
        """The first glob that fits each text, or -1."""
        raw = [t.encode() for t in texts]
        lengths = np.array([len(r) for r in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        falling = -lengths[order]
        state = np.tile(self.start, (len(raw), 1))
        for i in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(falling, -i, side="left"))  # texts longer than i come first
            chars = data[begins[:live] + i]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[chars]) | (now & self.loop[chars])
        found = np.full(len(raw), -1, np.int32)
        for k in range(len(self.ends) - 1, -1, -1):
            word, bit = self.ends[k]
            found[(state[:, word] & bit) != 0] = k
        out = np.empty_like(found)
        out[order] = found
        return out


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    host_rules: tuple[tuple[str, str], ...] = HOST_RULES,
    glob_rules: tuple[tuple[str, str], ...] = GLOB_RULES,
) -> DataFrame:
    """Host, path, rule and verdict of every page's ``url``.

    Of the host rules that fit, the longest decides and is named in ``rule``.
    Else ``rule`` is null and the first fitting glob decides, named in
    ``glob``; a URL that nothing fits is allowed.  Null URLs and those
    without ``://`` have an empty host and path.  Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    ordered = sorted(host_rules, key=lambda r: (-len(r[1]), r[1]))
    globs = ["*." + rule + "**" for _, rule in ordered] + [glob for _, glob in glob_rules]
    built: list[GlobAutomaton] = []

    def first_glob(texts: pd.Series) -> pd.Series:
        if not built:
            built.append(GlobAutomaton(globs))
        return pd.Series(built[0].first_match(texts.tolist()), dtype="int32")

    def pick(values: list[str | None]) -> Column:
        return F.element_at(F.array(*(F.lit(v).cast("string") for v in values)), F.col("_glob") + 1)

    match = F.pandas_udf(first_glob, "int")
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("_glob", match(F.concat(F.lit("."), "host", "path")))
    known = F.col("_glob") >= 0
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(known, pick([rule for _, rule in ordered] + [None] * len(glob_rules))).alias("rule"),
        F.when(known, pick([verdict for verdict, _ in (*ordered, *glob_rules)])).otherwise("allow").alias("verdict"),
        F.when(known, pick([None] * len(ordered) + [glob for _, glob in glob_rules])).alias("glob"),
    )
