"""Web archives and an index that finds captures in them by URL.

Pages become WARC records, each compressed by itself, so that any record can be
read alone.  The index keeps the captures sorted by URL key, the host's labels
in reverse order, which puts the pages of a site together.  It has two levels:
compressed blocks of captures, and a sparse directory with the first key of each
block.  A lookup searches the directory by bisection, reads the one range of the
index that holds the key, and then the record's range of the archive.

Tasks write files of their own names through ``pyarrow.fs`` to storage that all
executors share.  A file counts only once the task's rows, which name it, are
stored; files that lost or repeated tasks left behind are never read.
"""

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.groups import join_groups
from shiftledger.session import materialize, scratch_dir
from shiftledger.sources.tables import read_table

BREAK = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_CAPTURES = 3000
READ_BYTES = 1 << 23  # neighbouring records are read together up to this size
CAPTURE = "url_key string, archive string, offset bigint, length bigint"


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host's labels in reverse order, then path and query; scheme, port and fragment don't count."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[^/?#]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^(?:(?:[^/?#]*:)?//[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest))


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on shared storage, and the folder's path in it."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)


def record(page_id: str, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One compressed record; with an ``original``, a revisit that refers to it and has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{quote(page_id)}>"]
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(original)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + BREAK + block + BREAK, compresslevel=4, mtime=0)


def parse_record(data: bytes) -> tuple:
    """Page id, URL, type, original's id, payload size and digest, and the payload of a response."""
    head, rest = gzip.decompress(data).split(BREAK, 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(BREAK, 1)
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: unquote(fields[name][len("<urn:page:") : -1]) if name in fields else None
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise OSError(f"damaged record of page {page('WARC-Record-ID')}")
    text = None if payload is None else payload.decode()
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"), size, digest, text


def repeated_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload another page with a larger id has too, with the largest such id."""
    big = F.octet_length("payload") >= least_bytes
    digests = materialize(pages.where(big).select("id", F.unhex(F.sha1("payload")).alias("digest")), "payload-digests")
    groups = digests.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("copies"))
    groups = materialize(groups.where("copies > 1 AND original IS NOT NULL"), "payload-groups")
    return join_groups(digests, groups, "digest", "copies").where(~F.col("id").eqNullSafe(F.col("original"))).select("id", "digest", "original")


def write_archives(
    df: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write every row of ``df`` as a WARC record under ``folder``; returns where each one lies.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    largest id is a response and the others are revisits that refer to it.
    NULL payloads are empty, records without URL have no target, and rows
    repeated with the largest id are all responses.  Each task writes one archive.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("payload"))
    revisits = repeated_payloads(rows, least_bytes).distinct().withColumnRenamed("id", "revisit_id")
    same = F.col("id").eqNullSafe(F.col("revisit_id")) & (F.unhex(F.sha1("payload")) == F.col("digest"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    pages = rows.join(revisits, same, "left").select(
        text("id"), "url", url_key(F.col("url")).alias("url_key"), "payload", F.col("original").cast("string").alias("original")
    )
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = store(folder)
        out, name, offset = None, f"{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            if out is None:
                files.create_dir(root)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            lengths = []
            for page_id, url, payload, original in zip(batch["id"], batch["url"], batch["payload"], batch["original"]):
                data = record(page_id, url, payload.encode(), original, date)
                out.write(data)
                lengths.append(len(data))
            ends = offset + pd.Series(lengths, dtype="int64").cumsum()
            yield pd.DataFrame({"url_key": batch["url_key"], "archive": name, "offset": ends - lengths, "length": lengths})
            offset += sum(lengths)
        if out is not None:
            out.close()

    return materialize(pages.mapInPandas(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``captures`` under ``folder``; returns its parts, one for each range of keys.

    A part is a file of compressed blocks, followed by the directory of their
    first keys.  A key with very many captures runs over several parts.
    """
    order = ["url_key", "archive", "offset"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = store(folder)
        out, name, directory, last = None, f"{uuid.uuid4().hex}.index", [], None
        for batch in batches:
            if out is None:
                files.create_dir(root)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            for i in range(0, len(batch), BLOCK_CAPTURES):
                block = batch[i : i + BLOCK_CAPTURES]
                data = zlib.compress(json.dumps([block[c].tolist() for c in ("url_key", "archive", "offset", "length")]).encode())
                directory.append((block["url_key"].iloc[0], out.tell(), len(data)))
                last = block["url_key"].iloc[-1]
                out.write(data)
        if directory:
            at = out.tell()
            out.write(zlib.compress(json.dumps(directory).encode()))
            size = out.tell() - at
            out.close()
            yield pd.DataFrame([(name, directory[0][0], last, at, size)], columns=["part", "first_key", "last_key", "at", "size"])

    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "part string, first_key string, last_key string, at bigint, size bigint"
    return materialize(ordered.mapInPandas(write, schema), "index-parts")


class Part:
    """An open part of the index; keeps the block it read last."""

    def __init__(self, files: fs.FileSystem, path: str, at: int, size: int):
        self.file = files.open_input_file(path)
        self.directory = json.loads(zlib.decompress(self.file.read_at(size, at)))
        self.first_keys = [first for first, _, _ in self.directory]
        self.number, self.block = -1, None

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Archive, offset and length of every capture of ``key``."""
        for number in range(max(bisect_left(self.first_keys, key) - 1, 0), bisect_right(self.first_keys, key)):
            if number != self.number:
                _, at, size = self.directory[number]
                self.number, self.block = number, json.loads(zlib.decompress(self.file.read_at(size, at)))
            keys, *places = self.block
            yield from zip(*(column[bisect_left(keys, key) : bisect_right(keys, key)] for column in places))


def find_captures(parts: DataFrame, folder: str, keys: DataFrame) -> DataFrame:
    """Captures of the URL keys in the column ``url_key`` of ``keys``, each once however often its key is asked for.

    ``parts`` is what :func:`write_index` returned, a row for each task that
    wrote the index.  Keys go to the parts that can hold them; each part's keys
    are looked up in order, so that a block is read once.  Unknown keys find nothing.
    """
    known = parts.orderBy("first_key", "last_key").collect()
    first_keys, last_keys = [p.first_key for p in known], [p.last_key for p in known]

    def route(column: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(last_keys, key), bisect_right(first_keys, key))) for key in column], dtype=object)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = store(folder)
        number, part = -1, None
        for batch in batches:
            found = []
            for own, key in zip(batch["part"], batch["url_key"]):
                if own != number:
                    number, part = own, Part(files, f"{root}/{known[own].part}", known[own].at, known[own].size)
                for place in part.find(key):
                    found.append((key, *place))
                if len(found) >= 50_000:
                    yield pd.DataFrame(found, columns=["url_key", "archive", "offset", "length"])
                    found = []
            yield pd.DataFrame(found, columns=["url_key", "archive", "offset", "length"])

    asked = keys.where("url_key IS NOT NULL").select("url_key").distinct()
    asked = asked.select("url_key", F.explode(F.pandas_udf(route, "array<int>")("url_key")).alias("part"))
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return asked.repartition(tasks, "part").sortWithinPartitions("part", "url_key").mapInPandas(look_up, CAPTURE)


def read_records(captures: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """Read the records of ``captures`` from the archives under ``folder``.

    Returns page id, URL, record type, ``refers_to``, payload size and digest
    (base32 SHA-1, checked for responses) and ``payload``, NULL for revisits.
    Captures are read in the order of the archives, neighbours together.
    """
    schema = "page_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload string"
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = store(folder)
        for batch in batches:
            for archive, own in batch.groupby("archive", sort=False):
                with files.open_input_file(f"{root}/{archive}") as file:
                    apart = (own["offset"] != (own["offset"] + own["length"]).shift()) | (own["length"].cumsum() // READ_BYTES).diff().ne(0)
                    for _, run in own.groupby(apart.cumsum(), sort=False):
                        start = int(run["offset"].iloc[0])
                        data = file.read_at(int(run["length"].sum()), start)
                        found = [parse_record(data[o - start : o - start + n]) for o, n in zip(run["offset"], run["length"])]
                        yield pd.DataFrame(found, columns=names)

    stretch = F.floor(F.col("offset") / (16 * READ_BYTES))
    # a fixed number of tasks: captures are few bytes, but each stands for a record to read
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "offset")
    ids = {c: F.when(F.col(c) != "", F.col(c)).cast(id_type) for c in ("page_id", "refers_to")}
    return ordered.mapInPandas(read, schema).withColumns(ids)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of ``pages`` as it is found by its URL in archives written from the table."""
    pages, folder = read_table(spark, data_dir, "pages"), scratch_dir(spark, "warc")
    parts = write_index(write_archives(pages, folder), folder)
    found = find_captures(parts, folder, pages.select(url_key(F.col("url")).alias("url_key")))
    return read_records(found, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
