"""Web archives: pages written as WARC records, and records read back from archives of any size.

Archives are read in slices, cut wherever a line begins like a WARC record.
Payloads can hold such lines too, so every cut is only a candidate. From each
candidate its own header tells where the next record must begin. Records are
the candidates that this chain reaches from the start of the file. Where
records follow each other without a gap nothing has to be looked up; only the
places where a candidate's length and the next cut disagree are linked, and
pointer jumping finds those that the chain passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurestream.llm import tables
from featurestream.session import new_run_dir

#: A line that begins like a record. It can't overlap itself, so readers of neighbouring slices agree on it.
MARK = "\nWARC/1."
END = "\r\n\r\n"
#: Payloads from this size on are written once, whatever the number of records that have them.
SHARED_BYTES = 1000

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _record_uri(record: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks in the value are percent-encoded."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write (record_id, uri, payload) as archives, one for each task, into a new folder.

    Of records with equal payloads of SHARED_BYTES or more, that with the
    largest record_id is a response with the payload, and the others are
    revisits that refer to it. Rows that tie for the largest are all responses.
    A null payload is empty. Null ids and addresses have no header line.
    """
    body = F.coalesce(F.col("payload").cast("string").cast("binary"), F.lit(b""))
    rows = pages.select("record_id", F.col("uri").cast("string").alias("uri"), body.alias("body")).select(
        "*", F.octet_length("body").alias("size"), F.sha1("body").alias("digest"), F.xxhash64("body").alias("check")
    )
    same = ["digest", "check", "size"]
    shared = rows.where(F.col("size") >= SHARED_BYTES).groupBy(*same).agg(F.max("record_id").alias("holder"), F.count("*").alias("n"))
    rows = rows.join(tables.written(shared.where("n > 1").drop("n"), "shared-payloads"), same, "left")
    revisit = F.coalesce(F.col("holder") != F.col("record_id"), F.col("holder").isNotNull())
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END)
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_uri(F.col("record_id"))),
        _line("WARC-Date", now),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisit, _record_uri(F.col("holder")))),
        _line("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", length.cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(head, http, F.when(revisit, "").otherwise(F.col("body").cast("string")))
    rows.select(record.alias("value")).write.option("lineSep", END).text(folder)


def _header(head: Column, name: str) -> Column:
    """The value of a header line, null without one."""
    found = F.regexp_extract(head, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _spots(pieces: DataFrame) -> DataFrame:
    """(part, file, at, size, leap): where each piece begins and how far its own header leads.

    ``leap`` is null for a piece that has no complete header. One task orders
    the numbers of one file, about 40 bytes for each record.
    """
    head = F.substring_index("value", END, 1)
    whole = F.instr("value", END) > 0
    length = _header(head, "Content-Length").try_cast("long")
    leap = F.when(whole & F.col("value").rlike(r"^(WARC/1\.)?[01]\r\n"), F.octet_length(head) + len(END) + length + len(END) + len(MARK) - 1)
    upto = Window.partitionBy("file").orderBy("slice", "part")
    return pieces.select("part", "file", "slice", (F.octet_length("value") + len(MARK)).cast("long").alias("size"), leap.alias("leap")).select(
        "part", "file", (F.sum("size").over(upto) - F.col("size")).alias("at"), "size", "leap"
    )


def _passed(spots: DataFrame) -> DataFrame:
    """(file, at, upto, onward): the gaps that the chain from the start of each file passes.

    A gap is a piece whose header doesn't lead to the next piece. ``upto`` is
    where it leads, and ``onward`` tells whether a piece begins there.
    """
    gaps = spots.where("leap is null or leap != size").select("file", "at", (F.col("at") + F.col("leap")).alias("upto"))
    landings = gaps.join(spots.select("file", F.col("at").alias("upto")), ["file", "upto"])
    gap, nothing = F.col("at"), F.lit(None).cast("long")
    marks = (
        gaps.select("file", "at", gap.alias("gap"), nothing.alias("source"))
        .union(landings.select("file", "upto", nothing, gap))
        .union(spots.where("at = 0").select("file", "at", nothing, F.lit(-1).cast("long")))
    )
    ahead = Window.partitionBy("file").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    links = tables.settle(
        marks.withColumn("gap", F.min("gap").over(ahead)).where("source is not null").select("file", F.col("source").alias("at"), F.col("gap").alias("to"))
    )
    passed = links.where("at = -1").select("file", F.col("to").alias("at"))
    jumps = links.where("at >= 0")
    while not jumps.isEmpty():
        passed = tables.settle(passed.union(passed.join(jumps, ["file", "at"]).select("file", "to")))
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("end"))
        jumps = tables.settle(jumps.join(further, ["file", "to"]).select("file", "at", F.col("end").alias("to")))
    onward = landings.select("file", "at", F.lit(True).alias("onward"))
    return passed.join(gaps, ["file", "at"]).join(onward, ["file", "at"], "left").select(
        "file", "at", "upto", F.coalesce("onward", F.lit(False)).alias("onward")
    )


def _record_texts(pieces: DataFrame) -> DataFrame:
    """(file, text) of each record, from pieces that may be parts of one."""
    spots = tables.settle(_spots(pieces))
    passed = _passed(spots).select("file", "at", F.struct("at", "upto", "onward").alias("gap"))
    sofar = Window.partitionBy("file").orderBy("at")
    last = F.last("gap", ignorenulls=True).over(sofar)
    inside = F.coalesce(F.col("at") < F.col("gap.upto"), F.lit(False))
    special = (
        spots.join(passed, ["file", "at"], "left")
        .withColumn("gap", last)
        .where(F.col("gap").isNotNull() & (inside | ~F.col("gap.onward")))
        .select("part", F.when(inside, F.col("gap.at")).alias("record"), F.when(inside, F.col("gap.upto") - F.col("gap.at")).alias("leap"))
    )
    special = tables.written(special, "split-records")
    alone = pieces.join(special, "part", "left_anti").select("file", F.col("value").alias("text"))
    parts = pieces.join(special.where("record is not null"), "part").groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("slice", "part", "value"))).alias("parts"), F.first("leap").alias("leap")
    )
    text = F.array_join(F.transform("parts", lambda p: p["value"]), MARK)
    complete = F.octet_length(text) >= F.col("leap") - len(MARK) + 1 - len(END)
    return alone.union(parts.where(complete).select("file", text.alias("text")))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives of a folder, plain or compressed.

    (file, record_type, record_id, refers_to, uri, payload_bytes,
    payload_digest, payload): ids are null where they aren't of the form that
    ``write_archives`` gives them. The payload is what follows the HTTP header,
    if there is one. A revisit has no payload; its size and digest are those of
    the response it refers to. Reading a file ends where its chain of records
    breaks; a record that the end of its file cuts off isn't returned.
    """
    lines = spark.read.option("lineSep", MARK).text(folder)
    pieces = tables.written(
        lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("slice"),
            F.monotonically_increasing_id().alias("part"),
            "value",
        ),
        "archive-pieces",
    )
    head = F.substring_index("text", END, 1)
    length = _header(head, "Content-Length").cast("int")
    block = F.substring(F.col("text").cast("binary"), F.octet_length(head) + len(END) + 1, length)
    parsed = _record_texts(pieces).select("file", head.alias("head"), block.alias("block"))
    http = F.when(_header(F.col("head"), "Content-Type").startswith("application/http"), F.substring_index(F.col("block").cast("string"), END, 1))
    skipped = F.coalesce(F.octet_length("http") + len(END), F.lit(0))
    number = r"^<urn:record:(-?\d+)>$"
    records = parsed.withColumn("http", http).select(
        "file",
        _header(F.col("head"), "WARC-Type").alias("record_type"),
        *(
            F.regexp_extract(_header(F.col("head"), name), number, 1).try_cast("long").alias(column)
            for name, column in (("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"))
        ),
        _header(F.col("head"), "WARC-Target-URI").alias("uri"),
        F.when(_header(F.col("head"), "WARC-Type") != "revisit", F.substring(F.col("block"), skipped + 1, F.octet_length("block"))).alias("payload"),
        _header(F.col("http"), "Content-Length").cast("long").alias("stated"),
        F.regexp_extract(_header(F.col("head"), "WARC-Payload-Digest"), r"^sha1:(.*)$", 1).alias("digest"),
    )
    return records.select(
        "file", "record_type", "record_id", "refers_to", "uri",
        F.coalesce(F.octet_length("payload").cast("long"), "stated").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        "payload",
    )


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to), read back from archives of all pages."""
    pages = tables.read(spark, tables_dir, "pages")
    folder = new_run_dir(spark, "web-archives")
    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), folder)
    return read_archives(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
