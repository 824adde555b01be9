"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, so that one range read fetches one
record. A page whose payload another page has too becomes a revisit record without the payload.

The index lists every capture under its URL with the host reversed (``com,example,www)/path``), which
puts a site's pages side by side. It is sorted and cut into compressed blocks; a sparse directory
keeps the first key of each block. A look-up searches the directory, unpacks the blocks that can hold
the key, and reads the records from the archives.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache
from urllib.parse import quote

import pandas as pd
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import parts_for, settled, with_group_facts
from tagtally.llm.files import new_file, storage
from tagtally.session import new_work_dir

#: Payloads below this many bytes are always stored: a revisit record would save nothing.
REVISIT_BYTES = 1000

#: Captures in one index block.
BLOCK_LINES = 3000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str) -> str:
    """The sort key of a URL: scheme, ``www.`` and port dropped, host reversed, no white space."""
    match = re.fullmatch(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)(?:#.*)?", url, re.I | re.S)
    if not match:
        return re.sub(r"\s", lambda m: quote(m[0]), url)
    host, path = match[1].lower().removeprefix("www."), match[2] or "/"
    return re.sub(r"\s", lambda m: quote(m[0]), ",".join(reversed(host.split("."))) + ")" + path)


def warc_record(page: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: the response, or the revisit of page ``refers_to`` with the response's head alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http + payload if refers_to is None else http
    kind = (["WARC-Type: response"] if refers_to is None else
            ["WARC-Type: revisit", f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"])
    head = ["WARC/1.1", *kind, f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """A record's header fields, the head of its HTTP response, and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def find_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """``id, digest, refers_to`` of pages whose payload a page with a larger id has too."""
    large = (pages.where(F.octet_length(payload_col) >= REVISIT_BYTES)
             .select(F.col(id_col).alias("id"), F.sha1(payload_col).alias("digest")))
    return (with_group_facts(large, ["digest"], "id", refers_to=F.max("id"))
            .where("id < refers_to").select("id", "digest", "refers_to").distinct())


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write all ``pages`` as WARC files in ``folder`` and index them; returns the sparse directory.

    The directory has one row per index block: its first key, file, offset and length. ``date`` is
    the capture date to note in the records. A null payload is empty. A null URL is listed under the
    empty key. Ids must be whole numbers and tell pages apart: a null id is written as -1, neither
    revisits nor is referred to, and of rows that repeat an id each is written.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ExitStack() as opened:
            stream, at = None, 0
            for batch in batches:
                rows = []
                if stream is None and len(batch):
                    name, stream = new_file(folder, ".warc.gz")
                    opened.enter_context(stream)
                for page, url, html, digest, other in zip(*(batch[c] for c in batch)):
                    record = warc_record(page, url, html.encode(), digest, None if other < 0 else other, date)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = packer.compress(record) + packer.flush()
                    stream.write(data)
                    rows.append((url_key(url), name, at, len(data)))
                    at += len(data)
                yield pd.DataFrame(rows, columns=["key", "file", "at", "size"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(url_col, F.lit("")).alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("html"))
    marked = rows.withColumn("digest", F.sha1("html")).join(
        find_revisits(rows, "id", "html"), ["id", "digest"], "left").select(
        F.coalesce("id", F.lit(-1)).alias("id"), "url", "html", "digest",
        F.coalesce("refers_to", F.lit(-1)).alias("refers_to"))
    captures = settled(marked.mapInPandas(write, "key string, file string, at long, size long"), "captures")
    return write_index(captures, folder)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures by key into compressed blocks; returns the directory of the blocks."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ExitStack() as opened:
            stream, at, lines = None, 0, []

            def block() -> pd.DataFrame:
                nonlocal stream, at, name
                if stream is None:
                    name, stream = new_file(folder, ".index")
                    opened.enter_context(stream)
                data = zlib.compress("\n".join(" ".join(map(str, line)) for line in lines).encode())
                stream.write(data)
                at += len(data)
                return pd.DataFrame([(lines[0][0], name, at - len(data), len(data))],
                                    columns=["first", "file", "at", "size"])

            name = ""
            for batch in batches:
                for line in batch.itertuples(index=False):
                    lines.append(line)
                    if len(lines) == BLOCK_LINES:
                        yield block()
                        lines.clear()
            if lines:
                yield block()

    order = ["key", "file", "at"]
    ranged = captures.repartitionByRange(parts_for(captures, 32 << 20), *order).sortWithinPartitions(*order)
    return settled(ranged.mapInPandas(write, "first string, file string, at long, size long"), "directory")


@lru_cache(maxsize=1)
def _directory(path: str) -> list[tuple[str, str, int, int]]:
    store, folder = storage(path)
    table = ds.dataset(folder, format="parquet", filesystem=store).to_table(["first", "file", "at", "size"])
    return sorted(table.to_pandas().itertuples(index=False, name=None))


def find_captures(urls: DataFrame, directory: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """Every archived capture of the given URLs, read from the archives.

    Returns ``page, payload_bytes, payload_digest, record_type, refers_to``. A stored payload is
    checked against its length and digest. A URL's captures may fill many blocks, so each block is
    searched on its own, in whatever task. URLs that differ only in what :func:`url_key` drops are
    one URL here.
    """
    path = directory.inputFiles()[0].rsplit("/", 1)[0] if directory.inputFiles() else None

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = _directory(path)
        firsts = [first for first, *_ in blocks]
        for batch in batches:
            rows = []
            for key in {url_key(url) for url in batch["url"]}:
                low = max(0, bisect_left(firsts, key) - 1)
                rows += [(key, *block[1:]) for block in blocks[low:bisect_right(firsts, key)]]
            yield pd.DataFrame(rows, columns=["key", "file", "at", "size"])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = storage(folder)

        @lru_cache(maxsize=64)
        def opened(name: str):
            return store.open_input_file(f"{top}/{name}")

        @lru_cache(maxsize=1)
        def lines(name: str, at: int, size: int) -> tuple[list[str], list[str]]:
            found = zlib.decompress(opened(name).read_at(size, at)).decode().split("\n")
            return [x.split(" ", 1)[0] for x in found], found

        for batch in batches:
            rows = []
            for key, name, at, size in batch[["key", "file", "at", "size"]].itertuples(index=False):
                keys, found = lines(name, at, size)
                for line in found[bisect_left(keys, key):bisect_right(keys, key)]:
                    _, archive, start, length = line.split(" ")
                    data = zlib.decompress(opened(archive).read_at(int(length), int(start)), 31)
                    rows.append(_capture(*parse_record(data)))
            yield pd.DataFrame(rows, columns=["page", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    result = "page long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    if path is None:
        return directory.sparkSession.createDataFrame([], result)
    keyed = urls.select(F.coalesce(url_col, F.lit("")).alias("url")).distinct()
    blocks = keyed.mapInPandas(locate, "key string, file string, at long, size long").distinct()
    grouped = blocks.repartition("file", "at").sortWithinPartitions("file", "at")
    return grouped.mapInPandas(fetch, result).withColumns({
        name: F.when(F.col(name) >= 0, F.col(name)) for name in ("page", "refers_to")})


def _capture(fields: dict[str, str], http: bytes, payload: bytes) -> tuple:
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (size, digest) != (len(payload), hashlib.sha1(payload).hexdigest()):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    number = re.compile(r"-?\d+")
    refers_to = number.search(fields.get("WARC-Refers-To", "-1"))[0]
    return int(number.search(fields["WARC-Record-ID"])[0]), size, digest, fields["WARC-Type"], int(refers_to)


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Archive ``pages`` and look every one of them up again: one row per page, see :func:`find_captures`."""
    folder = folder or new_work_dir(pages.sparkSession, "archive")
    directory = write_archive(pages, folder, id_col=id_col, url_col=url_col, payload_col=payload_col)
    return find_captures(pages, directory, folder, url_col).withColumnRenamed("page", id_col)
