"""Text jobs against plain Python on small made-up documents with odd rows among them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

SPACE = " \t\n\v\f\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: families of near copies, a shared line, empty, null and one-word texts."""
    draw = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)] + ["Été", "X#", "ß"]
    out = []
    for family in range(12):
        base = draw.choices(vocabulary, k=draw.choice([12, 60, 200]))
        for _ in range(draw.choice([1, 3, 8])):
            text = list(base)
            for _ in range(draw.choice([0, 1, 2, 6])):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            lines = [" ".join(text[:7]), " ".join(text[7:]), "  A shared line " if family % 2 else ""]
            out.append((len(out), "\n".join(lines), "s%d" % (family % 3)))
    return out + [(900, None, None), (901, "", "s1"), (902, "one", "s1"), (903, "one", "s2"), (904, " \n ", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame([(i, t, s, "en", 1) for i, t, s in rows], "doc_id long, text string, source string, lang string, n long")
    return frame.repartition(3)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_documents_equal_all_pairs(docs, rows, width, percent):
    from fareline.llm.ngram_join import similar_documents

    sets = {}
    for i, text, _ in rows:
        w = words((text or "").lower())
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                if linked and least[a] < least[b]:
                    least[b], changed = least[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in sets}


def test_shared_lines_are_dropped_everywhere(docs, rows):
    from fareline.llm.line_dedup import drop_shared_lines

    def key(line):
        return line.strip(SPACE).lower()

    seen = Counter(k for _, t, _ in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    for r in drop_shared_lines(docs, least_documents=3).collect():
        lines = (dict((i, t) for i, t, _ in rows)[r.doc_id] or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 3]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_mix_meets_its_targets(docs, rows):
    from fareline.llm.mixing import mix_documents

    got = mix_documents(docs).collect()
    total = sum(len(words(t)) for _, t, _ in rows)
    sources = {i: s for i, _, s in rows}
    targets = {sources[r.doc_id]: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    assert all(r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6 for r in got)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in got if sources[r.doc_id] == source) - target) <= 110


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(docs, rows):
    from fareline.llm.sharding import shard_documents

    got = shard_documents(docs, 5).collect()
    assert len(got) == len(rows) and all(r.grown_shard in (r.shard, 5) for r in got)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("shards", [7, 15])
def test_a_shard_that_fills_a_region_takes_rows_only_into_itself(docs, shards):
    from fareline.llm.sharding import shard_documents

    assert all(r.grown_shard in (r.shard, shards) for r in shard_documents(docs, shards).collect())


def test_leaks_are_found_with_changed_words(spark, docs, rows):
    from fareline.llm.decontaminate import leaked_passages

    item = words(next(t for _, t, _ in rows if t and len(words(t)) > 150))[20:60]
    item[10] = item[25] = "changed"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "never seen " * 9)], "item_id long, text string")
    got = leaked_passages(docs, benchmark).collect()
    assert got and {r.item_id for r in got} == {1} and max(r.n_matched for r in got) >= 36
    assert sorted(leaked_passages(docs, benchmark, batch_bytes=50_000).collect()) == sorted(got)  # in several batches


def test_quoted_parts_of_an_item_are_leaks(spark):
    from fareline.llm.decontaminate import leaked_passages

    long, short = [f"a{i}" for i in range(300)], [f"b{i}" for i in range(42)]
    texts = {1: ["x", *long[80:220], "y"], 2: [*short[:14], "x", *short[14:28], "y", *short[28:]], 3: ["x", *long[:8], "y", *short[:8]]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start_word, r.n_matched) for r in leaked_passages(docs, benchmark).collect()}
    assert got == {(1, 1): (-79, 140), (2, 2): (0, 14)}


def test_no_overlap_of_half_an_item_lacks_a_seed(spark):
    from itertools import combinations

    from fareline.llm.decontaminate import leaked_passages

    changed = {8: list(combinations(range(8), 2)), 12: list(combinations(range(12), 6)), 15: list(combinations(range(15), 4)), 60: [range(0, 60, 3), range(1, 60, 2)], 5: [()], 2: [()], 1: [()]}
    benchmark = spark.createDataFrame([(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in changed], "item_id long, text string")
    texts = [(n, "- " + " ".join("other" if i in places else f"w{n}x{i}" for i in range(n))) for n, cases in changed.items() for places in cases]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaked_passages(docs, benchmark).collect()}
    assert got == {(k, n) for k, (n, _) in enumerate(texts)}
    near = spark.createDataFrame([(1, "w5x0 w5x1 w5x2 w5x3 other w2x0")], "doc_id long, text string")
    assert leaked_passages(near, benchmark).count() == 0


def test_archives_keep_each_payload_once(spark):
    from pyspark.sql import functions as F

    from fareline.llm.warc import archive_round_trip

    html = {1: "<p>é\r\n\r\n</p>", 2: None, 3: "<p>é\r\n\r\n</p>", 4: "", 5: "x"}
    pages = spark.createDataFrame([(i, f"http://b.example/{i}" if i != 5 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    got = {r.page_id: r for r in archive_round_trip(pages.withColumn("captured", F.timestamp_seconds("page_id"))).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    assert {i: r.payload_bytes for i, r in got.items()} == {i: len((h or "").encode()) for i, h in html.items()}


def test_url_globs():
    from fareline.llm.urls import GlobAutomaton

    match = GlobAutomaton(["*.net/**", "**/ads/**", "*.a?c.org" + "/x" * 40, "**"]).first_match
    urls = [".m.net/a", ".net/", ".a.com/x.net/ads/1", ".abc.org" + "/x" * 40, ".a/c.org", "."]
    assert match(urls).tolist() == [0, 0, 1, 2, 3, 3]


def test_elias_fano_finds_what_it_holds():
    from fareline.llm.ngram_trie import EliasFano

    draw = np.random.default_rng(1)
    for size, top in ((1, 5), (1000, 1 << 40), (5000, 6000), (3000, 1 << 63)):
        values = np.unique(draw.integers(0, top, size, dtype=np.uint64))
        place = {v: i for i, v in enumerate(values.tolist())}
        asked = np.concatenate([values, draw.integers(0, top, 500, dtype=np.uint64)])
        assert EliasFano.build(values).find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_model_beats_single_words_and_counts_exactly(docs, rows):
    from fareline.llm.scoring import score_documents

    texts = {i: [*words((t or "").lower()), None] for i, t, _ in rows}
    counts = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    got = score_documents(docs).collect()
    for r in got:
        assert (r.n_tokens, r.n_known) == (len(texts[r.doc_id]), sum(counts[w] > 0 for w in texts[r.doc_id]))
        base = sum(np.log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for w in texts[r.doc_id])
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_empty_tables_give_empty_results(docs):
    from fareline.llm import decontaminate, licenses, line_dedup, mixing, ngram_join, scoring, sharding

    none = docs.where("doc_id < 0")
    jobs = [ngram_join.similar_documents, line_dedup.drop_shared_lines, mixing.mix_documents, sharding.shard_documents, licenses.scan_licenses, scoring.score_documents]
    assert [job(none).count() for job in jobs] == [0] * len(jobs)
    assert decontaminate.leaked_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_licence_phrases_and_templates(spark):
    from fareline.llm.licenses import scan_licenses

    texts = {
        1: "CC-BY, then cc by again. All rights reserved",
        2: "intro\nReleased under the MIT License\nend",
        3: "released under\nthe mit license",
        4: None,
        5: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in scan_licenses(docs).collect()}
    assert got == {
        1: (9, 3, 0, 6, "cc-by,reserved", "cc-by,reserved", 1.0),
        2: (7, 0, None, None, "", "mit", 1.0),
        3: (5, 0, None, None, "", "mit", 1.0),
        4: (0, 0, None, None, "", "", 0.0),
        5: (0, 0, None, None, "", "", 0.0),
    }


def test_host_rules_come_before_globs(spark):
    from fareline.llm.urls import judge_urls

    expected = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/ads/1": ("example.net", "/de/ads/1", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://b.com/ads/1": ("b.com", "/ads/1", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(expected)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {urls[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()} == expected


def test_globs_equal_regular_expressions():
    """Random globs and URLs over few letters, all globs in one automaton."""
    from fareline.llm.urls import GlobAutomaton

    draw = np.random.default_rng(4)
    parts = ["*", "**", "?", "/", ".", "a", "b", "ab"]
    globs = ["".join(draw.choice(parts, draw.integers(1, 9))) for _ in range(200)]
    urls = ["".join(draw.choice(["a", "b", "/", "."], draw.integers(0, 9))) for _ in range(500)]

    def expression(glob: str) -> re.Pattern:
        codes = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
        return re.compile("".join(codes.get(p) or re.escape(p) for p in re.findall(r"\*\*|.", glob)))

    expressions = [expression(g) for g in globs]
    expected = [next((i for i, e in enumerate(expressions) if e.fullmatch(u)), -1) for u in urls]
    assert list(GlobAutomaton(globs).first_match(urls)) == expected


def test_odd_fragments_lose_no_similar_pair():
    from fareline.llm.ngram_join import maybe_similar, odd_fragments, similar

    draw = np.random.default_rng(3)
    sets = []
    for size in (1, 7, 8, 9, 60, 64, 65, 500):
        base = draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        for changed in (0, size // 20, size // 9, size // 2):
            new = draw.integers(0, 1 << 63, changed + changed // 3, dtype=np.uint64)
            sets.append(np.unique(np.concatenate([base[changed:], new])))
    sizes = np.array([len(s) for s in sets])
    for percent in (50, 80, 90):
        linked = similar(sizes, [s.tobytes() for s in sets], percent)
        maybe = maybe_similar(sizes, [odd_fragments(s) for s in sets], percent)
        assert linked.sum() > len(sets) and not (linked & ~maybe).any()
        assert maybe.sum() < len(sets) ** 2 / 2


def test_quality_counts_equal_plain_python(spark, docs, rows):
    from fareline.llm.quality import judge_documents

    odd = {910: "a b c # a b c\nx <b>\nx <b>\n \n ", 911: "go on " * 60, 912: "é" * 5000}
    texts = {i: t for i, t, _ in rows} | odd
    added = spark.createDataFrame([(i, t, "s", None, 1) for i, t in odd.items()], docs.schema)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_documents(docs.union(added), labels).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        w, r = words(text), got[i]
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        seen = Counter(windows)
        again = {k + j for k, x in enumerate(windows) if seen[x] > 1 for j in range(3)}
        lines = Counter(x for x in (text or "").split("\n") if words(x))
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), lines.total() - len(lines), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w)) and r.kept == (not r.base_failed)


def test_a_rare_language_is_not_judged_by_the_others(spark):
    """Invented words of Latin and Thai letters."""
    from fareline.llm.quality import judge_documents

    draw = random.Random(8)
    latin, thai = (["".join(draw.choices(letters, k=5)) for _ in range(500)] for letters in ("etaoinshr", "กขคงจชซญดตถทธนบปพฟมยรลวสหอ"))
    rows = [(i, " ".join(draw.sample(latin, 80)), "en") for i in range(600)]
    rows += [(i, " ".join(draw.sample(thai, 80)), {0: "th", 1: "lo", 2: "en"}[i % 3]) for i in range(600, 630)]
    labels = spark.createDataFrame([(i, 1) for i in range(601)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert all(kept[i] == (i % 3 < 2) for i in range(600, 630)) and sum(kept[i] for i in range(600)) > 570
