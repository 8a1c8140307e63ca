"""Web captures as WARC archives, and one ordered index over all of them.

Pages are written as WARC 1.1 records; a page whose payload is stored already becomes a revisit that
points to it. Each archive's captures are sorted where they are read. These runs are then merged
by ranges of URL key and time with loser trees, which gives every URL's history in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlake.llm.storage import shared_path, stored

# Payloads from this size on are stored once.
MIN_REVISIT_BYTES = 1000
# Index rows that one task merges, roughly.
RANGE_ROWS = 100_000

_VERSION = "WARC/1.1\r\n"
_RECORD_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = ("url_key string, timestamp timestamp, capture_id long, url string, record_type string, "
          "refers_to long, payload_bytes long, payload_digest string")


def url_key(url: Column) -> Column:
    """The host's parts from the last to the first, then the rest of the URL, so that the captures
    of a site and its subdomains sort together. Empty for a NULL URL."""
    lower = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(lower, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    rest = F.regexp_replace(lower, r"^[a-z][a-z0-9+.-]*://[^/?#]*", "")
    return F.when(host == "", lower).otherwise(
        F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), rest))


def http_body(payload: Column) -> Column:
    """The length header and the body of a response. If the payload, with the blank lines around it,
    holds what separates records, it is sent in chunks that split every such version line."""
    cut = F.split(payload, r"(?<=WA)(?=RC/1\.1)")
    chunks = F.transform(cut, lambda c: F.concat(F.lower(F.hex(F.octet_length(c).cast("long"))),
                                                 F.lit("\r\n"), c, F.lit("\r\n")))
    blank = F.lit(_RECORD_END)
    return F.when(F.contains(F.concat(blank, payload, blank), F.lit(_RECORD_END + _VERSION)),
                  F.concat(F.lit("Transfer-Encoding: chunked\r\n\r\n"), F.concat_ws("", chunks),
                           F.lit("0\r\n\r\n"))) \
            .otherwise(F.concat(F.lit("Content-Length: "), F.octet_length(payload),
                                F.lit("\r\n\r\n"), payload))


def records(pages: DataFrame, capture_id: str, url: str, body: str, captured_at: Column,
            min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """One WARC record of text per page.

    Of the pages with one payload of at least ``min_revisit_bytes``, that with the largest id keeps
    it. A NULL body is an empty payload, a NULL URL is left out, and white space and control
    characters in a URL are written as %20.
    """
    payload = F.coalesce(F.col(body), F.lit(""))
    rows = pages.select(F.col(capture_id).cast("long").alias("id"), F.col(url).alias("url"),
                        captured_at.alias("at"), payload.alias("payload"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    large = F.octet_length("payload") >= min_revisit_bytes
    # Written first, so that Spark can split the join below where one payload is very common.
    kept = stored(rows.where(large).groupBy("digest")
                  .agg(F.max("id").alias("kept"), F.count("*").alias("n"))
                  .where("n > 1").select("digest", "kept"), "payloads")
    rows = rows.join(kept, "digest", "left")
    is_revisit = large & (F.col("kept") != F.col("id"))
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                        F.when(is_revisit, F.concat(F.lit("Content-Length: "),
                                                    F.octet_length("payload"), F.lit("\r\n\r\n")))
                        .otherwise(http_body(F.col("payload"))))

    def line(name: str, *value: Column | str) -> Column:
        parts = [F.lit(v) if isinstance(v, str) else v for v in value]
        return F.concat(F.lit(f"{name}: "), *parts, F.lit("\r\n"))

    safe_url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    head = F.concat_ws(
        "", F.lit(_VERSION),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", "<urn:capture:", F.col("id"), ">"),
        line("WARC-Date", F.date_format(F.to_utc_timestamp("at", F.current_timezone()),
                                        "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", safe_url),
        line("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(is_revisit, F.concat(line("WARC-Refers-To", "<urn:capture:", F.col("kept"), ">"),
                                    line("WARC-Profile", _PROFILE))),
        line("Content-Type", "application/http; msgtype=response"))
    return rows.withColumn("response", response).select(
        F.concat(head, line("Content-Length", F.octet_length("response")), F.lit("\r\n"),
                 F.col("response")).alias("record"))


def write_archives(found: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, one for each task."""
    found.write.option("lineSep", _RECORD_END).option("compression", "gzip").text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of the records in ``data``, which may start after a version line."""
    version, at = _VERSION.encode(), 0
    while at < len(data):
        at += len(version) * data.startswith(version, at)
        end = data.index(b"\r\n\r\n", at)
        headers = dict(h.split(": ", 1) for h in data[at:end].decode().split("\r\n"))
        at = end + 4 + int(headers["Content-Length"])
        yield headers, data[end + 4:at]
        at += len(_RECORD_END)


def http_payload(content: bytes) -> tuple[bytes, int]:
    """The payload of an HTTP response, and the size that it states for it."""
    head, _, body = content.partition(b"\r\n\r\n")
    name, _, value = head.rpartition(b"\r\n")[2].partition(b": ")
    if name == b"Content-Length":
        return body, int(value)
    chunks, at = [], 0
    while size := int(body[at:(start := body.index(b"\r\n", at) + 2)], 16):
        chunks.append(body[start:start + size])
        at = start + size + 2
    payload = b"".join(chunks)
    return payload, len(payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives below ``path``, with the size and digest of each full payload.

    A stored payload that doesn't match its digest raises an error.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(uri: str) -> int:
            return int(uri.rstrip(">").rpartition(":")[2])

        for batch in batches:
            rows = []
            for value in batch.column(0):
                for headers, content in parse_records(value.as_py()):
                    payload, size = http_payload(content)
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    is_response = headers["WARC-Type"] == "response"
                    if is_response and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{headers['WARC-Record-ID']}: the payload is damaged")
                    refers_to = headers.get("WARC-Refers-To")
                    rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Date"],
                                 headers.get("WARC-Target-URI"), headers["WARC-Type"],
                                 refers_to and number(refers_to), size, digest))
            kinds = [pa.int64(), *[pa.string()] * 3, pa.int64(), pa.int64(), pa.string()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["capture_id", "date", "url", "record_type", "refers_to",
                                         "payload_bytes", "payload_digest"])

    lines = spark.read.option("lineSep", _RECORD_END + _VERSION).text(path)
    found = lines.select(F.col("value").cast("binary")).mapInArrow(
        parse, "capture_id long, date string, url string, record_type string, refers_to long, "
               "payload_bytes long, payload_digest string")
    return found.select(url_key(F.col("url")).alias("url_key"),
                        F.to_timestamp("date").alias("timestamp"), "capture_id", "url",
                        "record_type", "refers_to", "payload_bytes", "payload_digest")


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; yields each item's run and its place there.

    An inner node keeps the run that lost there, so a new item only meets the losers on its way up.
    """
    leaves = len(runs)
    at = [0] * leaves
    keys: list[tuple] = [(not run, run[0] if run else (), i) for i, run in enumerate(runs)]
    losers = [-1] * leaves

    def climb(run: int) -> int:
        node = (run + leaves) // 2
        while node:
            if losers[node] < 0:  # still being built: wait for the other side
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = max((climb(run) for run in range(leaves)), default=-1)
    while winner >= 0 and not keys[winner][0]:
        yield winner, at[winner]
        at[winner] += 1
        done = at[winner] == len(runs[winner])
        keys[winner] = (done, () if done else runs[winner][at[winner]], winner)
        winner = climb(winner)


def merge_index(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and id, across the partitions of the result."""
    key = ["url_key", "timestamp", "capture_id"]
    runs = stored(captures.sortWithinPartitions(*key)
                  .withColumn("place", F.monotonically_increasing_id()), "index-runs")
    ranges = runs.count() // RANGE_ROWS + 1

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)  # the rows of one range
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        own: dict[int, list[tuple]] = {}
        starts: dict[int, int] = {}
        keys = zip(*(rows[k].to_pylist() for k in key), strict=True)
        for i, (place, at) in enumerate(zip(rows["place"].to_pylist(), keys, strict=True)):
            run = place >> 33  # how Spark marks the partition that numbered a row
            starts.setdefault(run, i)
            own.setdefault(run, []).append(at)
        first = list(starts.values())
        order = [first[run] + i for run, i in merge_runs(list(own.values()))]
        yield from rows.drop_columns("place").take(order).combine_chunks().to_batches(10_000)

    return (runs.repartitionByRange(ranges, *key).sortWithinPartitions("place")
            .mapInArrow(merge, _INDEX))


def capture_histories(pages: DataFrame, captured_at: Column, capture_id: str = "page_id",
                      url: str = "url", body: str = "html") -> DataFrame:
    """Write pages to archives in the shared folder, read them back, and give their ordered index.

    Ids must be unique and not NULL. Columns besides those named play no part.
    """
    spark = pages.sparkSession
    path = shared_path(spark, "archives")
    write_archives(records(pages, capture_id, url, body, captured_at), path)
    return merge_index(read_archives(spark, path))
