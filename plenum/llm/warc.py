"""Write web pages to WARC archives with an index, and read selected records back.

Each record is a gzip member of its own. The index holds archive, offset and
length of every record, so a reader fetches just the records it needs:
neighbouring byte ranges are read together.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm.frames import keep, load
from plenum.workdir import shared_dir

#: Payloads from this size on are stored once; further pages with the same payload refer to the first.
LEAST_SHARED_BYTES = 100
#: Bytes after which a writer starts a new archive.
ARCHIVE_BYTES = 512_000_000
#: Largest gap between two ranges that are still read together, and most bytes of one read.
GAP_BYTES, READ_BYTES = 65_536, 8_000_000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(date: str, name: str, url: str | None, kind: str, digest: str, size: int, payload: bytes,
           refers_to: str | None) -> bytes:
    """One WARC record. ``Payload-Length`` is an extension field, as a revisit record carries no payload."""
    block = _HTTP + payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) if url else None, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response", "Payload-Length": size, "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def with_first_pages(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Pages with ``payload``, its ``digest`` and ``n_bytes``, and ``first_id``: the smallest id with that payload.

    ``first_id`` is null for payloads that occur once or are smaller than
    ``least_bytes``. Only digests that repeat are joined back, so most pages
    find no partner, and Spark splits a digest that very many pages share.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "n_bytes": F.octet_length("payload").cast("long")})
    shared = pages.where(F.col("n_bytes") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return pages.join(shared, "digest", "left")


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every page as a record and return the index, one row per page.

    ``pages`` has page_id, url and html (null: an empty payload). Columns of
    the index: page_id, url, digest, archive, offset, length. The archives go
    to ``folder`` (by default a new one under the shared checkpoint folder),
    which all executors must reach. A task that is run again writes new
    archives; the index names only those of tasks that succeeded. Rows that
    repeat a page are all written; each with the smallest id is a response.
    """
    spark = pages.sparkSession
    folder = folder or f"{shared_dir(spark)}/plenum/llm/archives-{uuid.uuid4().hex}"
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    id_type = pages.schema["page_id"].dataType.simpleString()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, at, name = None, 0, ""
        for batch in batches:
            places = []
            for page, url, payload, digest, size, first in batch.itertuples(index=False):
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                again = first is not None and first != page
                data = record(date, str(page), url, "revisit" if again else "response", digest, size,
                              b"" if again else payload, str(first) if again else None)
                member = zlib.compress(data, 3, 31)
                out.write(member)
                places.append((name, at, len(member)))
                at += len(member)
            found = pd.DataFrame(places, columns=["archive", "offset", "length"])
            yield pd.concat([batch[["page_id", "url", "digest"]], found], axis=1)
        if out is not None:
            out.close()

    rows = with_first_pages(pages).select(
        "page_id", "url", "payload", "digest", "n_bytes", F.col("first_id"))
    # Ids travel as text, so that pandas turns no missing id into a number.
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("page_id", "first_id")})
    index = rows.mapInPandas(write, "page_id string, url string, digest string, archive string, offset long, length long")
    return keep(index.select(F.col("page_id").cast(id_type), "url", "digest",
                             F.concat(F.lit(folder + "/"), "archive").alias("archive"), "offset", "length"), "index")


def read_together(offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """First and last position (exclusive) of each run of sorted ranges that one read fetches."""
    first = 0
    for i in range(1, len(offsets) + 1):
        if i == len(offsets) or (offsets[i] - offsets[i - 1] - lengths[i - 1] > GAP_BYTES
                                 or offsets[i] + lengths[i] - offsets[first] > READ_BYTES):
            yield first, i
            first = i


def read_records(selected: DataFrame) -> DataFrame:
    """Read the records that rows of an index select.

    Returns page_id, ``record_type``, ``refers_to`` (null but for revisits),
    ``payload_bytes`` and ``payload_digest`` of the full payload, and the
    ``payload`` itself (null for revisits). A payload that does not have the
    digest its record names raises an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, rows in batch.groupby("archive", sort=False):
                store, path = fs.FileSystem.from_uri(archive)
                ids, offsets, lengths = (rows[c].tolist() for c in ("page_id", "offset", "length"))
                with store.open_input_file(path) as source:
                    for a, b in read_together(offsets, lengths):
                        start = offsets[a]
                        data = source.read_at(offsets[b - 1] + lengths[b - 1] - start, start)
                        found = []
                        for i in range(a, b):
                            at = offsets[i] - start
                            fields, payload = parse(zlib.decompress(data[at:at + lengths[i]], 31))
                            revisit, digest = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"][7:]
                            if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                                raise ValueError(f"damaged record at {offsets[i]} of {archive}")
                            refers_to = fields["WARC-Refers-To"][10:-1] if revisit else None
                            found.append((ids[i], fields["WARC-Type"], refers_to, int(fields["Payload-Length"]), digest,
                                          None if revisit else payload))
                        yield pd.DataFrame(found, columns=names)

    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    id_type = selected.schema["page_id"].dataType.simpleString()
    ordered = selected.select(F.col("page_id").cast("string"), "archive", "offset", "length").repartitionByRange(
        "archive", "offset").sortWithinPartitions("archive", "offset")
    found = ordered.mapInPandas(read, "page_id string, record_type string, refers_to string, payload_bytes long, "
                                      "payload_digest string, payload binary")
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records as they are read back."""
    index = write_archives(load(spark, folder, "pages"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
