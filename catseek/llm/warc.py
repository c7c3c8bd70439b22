"""WARC archives: writing payloads as segmented records and putting them together again."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catseek.llm.text import broadcast_if_small
from catseek.session import reliable_checkpoint

BREAK = b"\r\n"
VERSION = b"WARC/1.1"
#: How the records of every version begin.
START = b"WARC/1."
#: States that a revisit has the payload of the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads of at least this size are stored once; equal ones become revisits.
LEAST_REVISIT = 1000
#: Bytes of a record's block, and of a transfer chunk, at most.
SEGMENT, CHUNK = 16_384, 4096
#: Bytes of blocks that a reading task hands on at once.
READ_BYTES = 16 << 20


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing.

    A chunk also ends inside anything that looks like the start of a record, so
    even uncompressed archives can be split at record starts alone.
    """
    starts = re.finditer(re.escape(START), payload)
    cuts = {0, len(payload), *range(0, len(payload), CHUNK), *(m.start() + 2 for m in starts)}
    ordered = sorted(cuts)
    parts = [payload[a:b] for a, b in zip(ordered, ordered[1:], strict=False)]
    return b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in [*parts, b""])


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; trailers are left out."""
    out, at = [], 0
    while True:
        end = body.index(BREAK, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        if len(out[-1]) < size:
            raise ValueError("a transfer chunk is cut off")
        at = end + 2 + size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items() if v is not None), b"Content-Length: %d" % len(block), b""]
    return BREAK.join(lines) + BREAK + block


def records(date: str, record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> Iterator[bytes]:
    """The records of one capture: a revisit, or a response with its continuations."""
    headers = {"WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Target-URI": re.sub(r"\s", "%20", uri or "") or None}
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record({"WARC-Type": "revisit", **headers, "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}, block)
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    count = -(-len(block) // SEGMENT)
    for number in range(1, count + 1):
        own = {"WARC-Segment-Number": number if count > 1 else None}
        if number == 1:
            own = {"WARC-Type": "response", **headers, **own}
        else:
            own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}/{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": f"<{record_id}>", **own}
            own["WARC-Segment-Total-Length"] = len(block) if number == count else None
        yield _record(own, block[(number - 1) * SEGMENT : number * SEGMENT])


def write_archives(captures: DataFrame, folder: str, captured: datetime | None = None) -> None:
    """Write ``record_id, uri, payload, rank`` as compressed WARC files, one for each partition.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes the capture with the
    largest ``rank`` is stored; the others refer to it.  A null payload is empty.
    ``captured`` is the date that all records state, by default the present.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    full = captures.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("digest", F.sha1("payload"))
    named = full.where(F.octet_length("payload") >= LEAST_REVISIT).select("digest", "record_id", F.struct("rank", "record_id").alias("capture"))
    stored = named.groupBy("digest").agg(F.max("capture").alias("stored"), F.count("*").alias("copies")).where("copies > 1")
    revisits = reliable_checkpoint(
        named.join(stored, "digest").where("record_id != stored.record_id").select("record_id", F.col("stored.record_id").alias("refers_to"))
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.iloc[first : first + 500].itertuples(index=False)
                yield pd.DataFrame({"value": [record for row in rows for record in records(date, *row)]})

    rows = full.join(broadcast_if_small(revisits), "record_id", "left").select("record_id", "uri", "payload", "digest", "refers_to")
    lines = rows.mapInPandas(write, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def whole_records(pieces: Iterator[tuple[int, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with lower-case names, and block of every record.

    ``pieces`` are a file and what follows each ``START`` in it, in file order.  A
    block is as long as its header states, so a piece that began inside of a block
    is put back there.  What stands before a file's first record is left out.
    """
    parts, file, header, missing = [], None, None, 0
    for own_file, piece in pieces:
        if missing > 0 and own_file == file:
            parts += [START, piece]
            missing -= len(START) + len(piece)
        elif missing > 0:
            break
        elif re.match(rb"\d\r\n", piece):
            parts, file, header = [piece], own_file, None
        else:
            continue
        if header is None:
            begun = b"".join(parts)
            end = begun.find(BREAK * 2) + 4
            missing = 1
            if end > 3:
                lines = re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", begun[:end].decode("utf-8", "replace"))
                header = {name.lower(): value for name, value in lines}
                missing = end + int(header["content-length"]) - len(begun)
        if missing <= 0:
            yield header, b"".join(parts)[end : end + int(header["content-length"])]
    if missing > 0:
        raise ValueError(f"record {(header or {}).get('warc-record-id')} is cut off")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of WARC files: ``record_id, record_type, refers_to, digest, payload, payload_bytes``.

    Archives of versions 1.0 and 1.1 are read, compressed or not.  Continuation
    records are grouped by the record they continue, ordered by segment number and
    joined; their total length must be the one stated, and none may be missing.
    Then HTTP headers and chunked transfer framing are removed.  A revisit has no
    payload, only its size.  A record that is cut off is an error.  So is, in an
    uncompressed archive, one that holds the start of another record and lies
    across the border of two of Spark's file splits.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["record_id", "number", "total", "record_type", "refers_to", "digest", "block"]
        found, held = [], 0
        for header, block in whole_records(piece for batch in batches for piece in zip(batch["file"], batch["value"], strict=True)):
            own = header["warc-record-id"]
            found.append(
                (
                    header.get("warc-segment-origin-id", own).strip("<>"),
                    int(header.get("warc-segment-number", 1)),
                    int(header.get("warc-segment-total-length", -1 if "warc-segment-number" in header else len(block))),
                    header["warc-type"],
                    header.get("warc-refers-to", "").strip("<>") or None,
                    header.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                    block,
                )
            )
            held += len(block)
            if held > READ_BYTES or len(found) == 1000:
                yield pd.DataFrame(found, columns=columns)
                found, held = [], 0
        yield pd.DataFrame(found, columns=columns)

    schema = "record_id string, number int, total long, record_type string, refers_to string, digest string, block binary"
    pieces = spark.read.text(folder, lineSep=START.decode()).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("file"), F.col("value").cast("binary").alias("value")
    )
    joined = pieces.mapInPandas(parse, schema).groupBy("record_id").agg(
        F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("number", "record_type", "refers_to", "digest", "block"))).alias("segments"),
    )

    @F.pandas_udf("payload binary, payload_bytes long")
    def decode(record_ids: pd.Series, totals: pd.Series, numbers: pd.Series, blocks: pd.Series) -> pd.DataFrame:
        found = []
        for record_id, total, number, parts in zip(record_ids, totals, numbers, blocks, strict=True):
            block = b"".join(parts)
            if list(number) != list(range(1, len(number) + 1)) or len(block) != total:
                raise ValueError(f"segments of {record_id} are missing or repeated")
            head, _, body = block.partition(BREAK * 2) if block.startswith(b"HTTP/") else (b"", b"", block)
            if b"transfer-encoding: chunked" in head.lower():
                body = dechunked(body)
            stated = re.search(rb"(?i)content-length: *(\d+)", head)
            found.append((body, int(stated[1]) if stated and not body else len(body)))
        return pd.DataFrame(found, columns=["payload", "payload_bytes"])

    whole = decode("record_id", "total", F.col("segments.number"), F.col("segments.block"))
    first = F.col("segments")[0]
    return joined.select(
        "record_id", first["record_type"].alias("record_type"), first["refers_to"].alias("refers_to"), first["digest"].alias("digest"), whole.alias("whole")
    ).select("record_id", "record_type", "refers_to", "digest", "whole.payload", "whole.payload_bytes")
