"""Web archives of captured pages and a merged index of their capture histories.

Pages are written as WARC 1.1 records.  A payload that several records share is stored once: the
record with the largest id is the response, the others are revisits that refer to it.  Reading an
archive file gives a run of index entries sorted by URL key and time.  The runs are cut into key
ranges, and every range is merged from its sorted runs by a tree of losers, so that the index is
ordered across all files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.session import stored

ENTRY = ("url_key string, captured_at timestamp, file string, offset long, page_id long, url string, "
         "record_type string, payload_bytes long, payload_digest string, refers_to long")
ORDER = ["url_key", "captured_at", "file", "offset"]
END = "\r\n\r\n"


def digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's bytes."""
    hex40 = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four digits to the base 32.
    parts = [F.lpad(F.conv(F.substring(hex40, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, records_per_file: int = 2000) -> None:
    """Write ``pages`` (page_id, url, payload, captured_at) as gzipped WARC files below ``folder``.

    Payloads of at least ``least_bytes`` bytes are stored once.  A null payload is empty, a null url
    is written as an empty one.  Rows that repeat the largest page_id are all responses; a row without
    page_id revisits a response that has one and is a response itself where there is none.
    """
    p = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                     F.coalesce("payload", F.lit("")).alias("payload"), "captured_at")
    p = p.withColumn("digest", digest(F.col("payload")))
    shared = (p.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").select("digest", "keeper"))
    p = p.join(stored(shared, "shared-payloads"), "digest", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("keeper")) & F.col("keeper").isNotNull(), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))),
                                                                  F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        # A line break inside a header would end it.
        F.lit("\r\nWARC-Target-URI: "), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: "), name("keeper"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END), block)
    (p.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def url_key(url: str) -> str:
    """Sort key of a URL: host parts reversed, then path and query, in lower case."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:  # not a URL: sorted by its text
        return url.lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def records(content: bytes):
    """Offset, headers and payload length and digest of each record of a gzipped archive file, in order."""
    number = lambda x: int(x[len("<urn:page:"):-1] or -1) if x else None
    with gzip.open(io.BytesIO(content)) as stream:
        while True:
            at = stream.tell()
            line = stream.readline()
            if not line:
                return
            if line.strip() != b"WARC/1.1":
                raise ValueError(f"no record starts at byte {at}")
            head = headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            stream.read(len(END))
            block.readline()
            size = int(headers(block)["content-length"])
            code = head["warc-payload-digest"].removeprefix("sha1:")
            if head["warc-type"] == "response":
                payload = block.read()
                code = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                size = len(payload)
            own = head["warc-record-id"]
            yield (url_key(head["warc-target-uri"]),
                   datetime.strptime(head["warc-date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc), at,
                   None if own == "<urn:page:>" else number(own), head["warc-target-uri"], head["warc-type"], size, code,
                   number(head.get("warc-refers-to")))


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archive files below ``folder``: one run a file, sorted by URL key and time."""
    def runs(frames):
        for f in frames:
            for path, content in zip(f["path"], f["content"]):
                found = sorted(((k, t, path, *rest) for k, t, *rest in records(content)), key=lambda e: e[:4])
                run = pd.DataFrame(found, columns=[c.split()[0] for c in ENTRY.split(", ")])
                yield run.astype({"page_id": "Int64", "refers_to": "Int64"})
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(runs, ENTRY)


class LoserTree:
    """K-way merge of sorted lists: each inner node keeps the loser of its match, the winner moves up."""

    def __init__(self, runs: list[list]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * len(runs)
        for i in range(len(runs)):
            self._play(i)

    def _beats(self, a: int, b: int) -> bool:
        if self.at[a] >= len(self.runs[a]) or self.at[b] >= len(self.runs[b]):
            return self.at[b] >= len(self.runs[b])
        return self.runs[a][self.at[a]] <= self.runs[b][self.at[b]]

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = winner
                return
            if self._beats(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self):
        while self.runs and self.at[i := self.losers[0]] < len(self.runs[i]):
            yield self.runs[i][self.at[i]]
            self.at[i] += 1
            self._play(i)


def merge_sorted(batches):
    """Merge the sorted stretches that arrive in ``batches`` into one order."""
    rows = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pylist([])])
    if not rows.num_rows:
        return
    keys = list(zip(*[rows.column(c).to_pylist() for c in ORDER], range(rows.num_rows)))
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    order = [k[-1] for k in LoserTree([keys[a:b] for a, b in zip(cuts, cuts[1:])])]
    yield from rows.take(pa.array(order)).to_batches(10_000)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives below ``folder``, ordered by URL key and time across partitions.

    Key ranges include time, file and offset, so even the history of a single busy URL is spread.
    """
    runs = stored(read_runs(spark, folder), "index-runs")
    return runs.repartitionByRange(*ORDER).mapInArrow(merge_sorted, ENTRY)
