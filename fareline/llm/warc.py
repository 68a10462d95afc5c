"""Write web pages as WARC archives, read archives back, and merge their capture indexes.

Pages with equal payloads are stored once: the page with the smallest id
keeps the payload, the others become revisit records that point to it.
Reading an archive gives one index entry per record, sorted within each file
by URL key, capture time and page.  These sorted runs are then merged, range
by range of the key, into capture histories in one global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.urls import url_host
from fareline.sources.files import cut_lineage, run_dir

CRLF = "\r\n"
RECORD_END = CRLF + CRLF
RECORDS_PER_FILE = 1000
ID_PREFIX = "urn:page:"

ENTRY_SCHEMA = "url string, captured string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
MERGED_SCHEMA = "url_key string, " + ENTRY_SCHEMA


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32."""
    digits = F.sha1(data)
    fives = (F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add payload, payload_digest and refers_to, null where the page keeps its own payload."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    full = pages.select("page_id", "url", "captured", payload.alias("payload")).withColumn("payload_digest", sha1_base32(F.col("payload").cast("binary")))
    ids = cut_lineage(full.select("page_id", "payload_digest", F.octet_length("payload").alias("_bytes")).distinct(), "warc-digests")
    shared = ids.where(F.col("_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    revisits = ids.join(shared.where("_n > 1"), "payload_digest").where("page_id > refers_to or page_id is null and refers_to is not null")
    revisits = revisits.select(F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to")
    same = full["page_id"].eqNullSafe(revisits["_id"]) & (full["payload_digest"] == revisits["_digest"])
    return full.join(revisits, same, "left").drop("_id", "_digest")


def record_text(row: dict[str, Column]) -> Column:
    """One WARC record without the two line ends that close it."""

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(CRLF)), F.lit(""))

    def page_uri(page: Column) -> Column:
        return F.concat(F.lit("<" + ID_PREFIX), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    original = row["refers_to"].isNull()
    size = F.octet_length(row["payload"]).cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF + "Content-Length: "), size, F.lit(RECORD_END))
    block = F.concat(http, F.when(original, row["payload"]).otherwise(""))
    url = F.replace(F.replace(row["url"], F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1" + CRLF),
        line("WARC-Type", F.when(original, "response").otherwise("revisit")),
        line("WARC-Record-ID", page_uri(row["page_id"])),
        line("WARC-Date", F.date_format(row["captured"], "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), row["payload_digest"])),
        F.when(original, "").otherwise(line("WARC-Refers-To", page_uri(row["refers_to"]))),
        F.when(original, "").otherwise(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" + CRLF)),
        F.lit("Content-Type: application/http;msgtype=response" + CRLF),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
        block,
    )


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, captured, html) as gzipped WARC files in the folder ``path``.

    Payloads of at least ``least_bytes`` bytes that several pages share are
    kept by the page with the smallest id; a page without an id never keeps
    one that a page with an id has too.  Repeated rows give repeated records.
    """
    full = with_originals(pages, least_bytes)
    text = record_text({c: F.col(c) for c in full.columns})
    writer = full.select(text.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        stop = data.index(b"\r\n\r\n", at)
        lines = data[at:stop].decode("utf-8").split(CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value for name, _, value in (x.partition(": ") for x in lines[1:])}
        end = stop + 4 + int(headers["content-length"])
        yield headers, data[stop + 4 : end]
        at = end + 4


def index_entry(headers: dict[str, str], block: bytes) -> tuple:
    """An index row; the digest of a stored payload is computed anew from what was read."""
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(head.decode("latin-1").lower().partition("content-length: ")[2].partition("\r")[0])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def page(name: str) -> int | None:
        digits = headers.get(name, "").strip("<>").removeprefix(ID_PREFIX)
        return int(digits) if digits else None

    return headers.get("warc-target-uri"), headers.get("warc-date"), page("warc-record-id"), size, digest, headers["warc-type"], page("warc-refers-to")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped WARC files in ``path``."""
    names = [part.split()[0] for part in ENTRY_SCHEMA.split(", ")]

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [index_entry(*record) for record in parse_records(gzip.decompress(content))]
                frame = pd.DataFrame(rows, columns=names)
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(entries, ENTRY_SCHEMA)


class LoserTree:
    """Merge sorted lists: each inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[list]):
        self.runs, self.at, k = runs, [0] * len(runs), len(runs)
        self.losers = [0] * k
        winners = [0] * k + list(range(k))
        for node in range(k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (b, a) if self.before(b, a) else (a, b)
        self.winner = winners[1] if k > 1 else 0

    def before(self, a: int, b: int) -> bool:
        i, j = self.at[a], self.at[b]
        if i == len(self.runs[a]):
            return False
        return j == len(self.runs[b]) or self.runs[a][i] < self.runs[b][j]

    def __iter__(self) -> Iterator:
        for _ in range(sum(map(len, self.runs))):
            best = self.winner
            yield self.runs[best][self.at[best]]
            self.at[best] += 1
            node = (best + len(self.runs)) // 2
            while node:
                if self.before(self.losers[node], best):
                    best, self.losers[node] = self.losers[node], best
                node //= 2
            self.winner = best


def sorted_runs(keys: list) -> list[list]:
    """Cut a list into its ascending stretches."""
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    return [keys[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def merge_index(entries: DataFrame) -> DataFrame:
    """Index entries in the global order of URL key, capture time and page.

    Each input file is sorted on its own first.  The shuffle deals the key's
    ranges out; a task gets a sorted run from each file and merges them.  A
    URL with very many captures is split over ranges by time and page.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    key = F.concat(host, F.lit(")"), F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^#]*)", 1))
    order = ["url_key", "captured", "page_id"]
    runs = cut_lineage(entries.withColumn("url_key", key).sortWithinPartitions(*order), "warc-runs")

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        frame = pd.concat(frames, ignore_index=True)
        pages = frame["page_id"].astype("Int64")
        keys = list(zip(frame["url_key"], frame["captured"].fillna(""), pages.fillna(-(1 << 63)), range(len(frame))))
        frame = frame.iloc[[k[-1] for k in LoserTree(sorted_runs(keys))]]
        yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    columns = [part.split()[0] for part in MERGED_SCHEMA.split(", ")]
    return runs.select(*columns).repartitionByRange(*order).mapInPandas(merged, MERGED_SCHEMA)


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages to WARC archives, read them back, and return the merged capture index.

    Null html is an empty payload, and a null URL stands first in the index.
    An empty table gives an empty index.
    """
    spark = pages.sparkSession
    path = run_dir(spark, "warc")
    write_archives(pages, path, least_bytes)
    return merge_index(read_archives(spark, path))
