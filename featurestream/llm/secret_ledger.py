"""Secrets in every version of every document, scanned once per content.

A text is addressed by the hash of its content (a blob). A ledger remembers
which blobs were scanned under which version of the rules, and what was found.
A run scans only the blobs that the ledger doesn't have for the current rules,
appends them, and joins the findings back to every path that holds the blob.

Spark's regular expressions give matches but no places. The places follow from
the lengths: a text is the gaps between matches and the matches in turn.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurestream.llm import tables
from featurestream.session import new_run_dir

#: Kind, pattern, the group whose length counts, and the least length.
RULES = (
    (
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        1,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: To be raised whenever a rule changes, so that known blobs are scanned again.
RULES_VERSION = 1

_FINDINGS = "array<struct<start:bigint,kind:int,end:bigint>>"


def find_secrets(blobs: DataFrame) -> DataFrame:
    """(blob, findings) of (blob, text): for each blob its matches as (start, kind, end), in that order.

    Places count characters from 0, the end is exclusive, and the kind is the
    rule's number. Blobs without a match have an empty list.
    """
    found = blobs.select(
        "blob", "text", *(F.regexp_extract_all("text", F.lit(rule), F.lit(0)).alias(kind) for kind, rule, _, _ in RULES)
    )

    def matches(number: int):
        """The gap before each match, its length, and the length that the rule judges."""
        kind, rule, group, _ = RULES[number]
        judged = F.regexp_extract_all("text", F.lit(rule), F.lit(group)) if group else F.col(kind)
        gaps = F.transform(F.split("text", rule, -1), F.length)
        zipped = F.zip_with(
            F.arrays_zip(gaps.alias("gap"), F.col(kind).alias("match")), judged,
            lambda x, y: F.struct(F.lit(number).alias("kind"), x["gap"].alias("gap"), F.length(x["match"]).alias("width"),
                                  F.length(y).alias("judged")),
        )
        return F.when(F.size(kind) > 0, F.slice(zipped, 1, F.size(kind)))

    none = F.array().cast("array<struct<kind:int,gap:int,width:int,judged:int>>")
    each = found.select("blob", F.concat(*(F.coalesce(matches(n), none) for n in range(len(RULES)))).alias("matches"))
    each = each.select("blob", F.posexplode_outer("matches").alias("number", "match")).select("blob", "number", "match.*")
    upto = Window.partitionBy("blob", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("width")).over(upto)
    least = F.element_at(F.array(*(F.lit(least) for _, _, _, least in RULES)), F.col("kind") + 1)
    spans = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("width"))
    kept = F.when(F.col("judged") >= least, F.struct("start", "kind", "end"))
    return spans.groupBy("blob").agg(F.array_sort(F.collect_list(kept)).cast(_FINDINGS).alias("findings"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """(blob, rules, findings) of everything scanned so far; empty before the first scan."""
    schema = f"blob string, rules int, findings {_FINDINGS}"
    try:
        return spark.read.schema(schema).parquet(ledger)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, ledger: str, name: str = "findings") -> DataFrame:
    """``versions`` (with a column text) with its findings in column ``name``, scanning only content that is new to the ledger.

    ``ledger`` is a folder that every executor reaches; it is made by the first
    scan. A null text counts as empty. Texts that many versions share are
    scanned once. A column that has that name already is replaced.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blob = F.sha2(text, 256)
    known = read_ledger(spark, ledger).where(F.col("rules") == RULES_VERSION)
    blobs = versions.select(blob.alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    new = find_secrets(blobs.join(known, "blob", "left_anti"))
    new.select("blob", F.lit(RULES_VERSION).alias("rules"), "findings").write.mode("append").parquet(ledger)
    hits = (
        read_ledger(spark, ledger)
        .where((F.col("rules") == RULES_VERSION) & (F.size("findings") > 0))
        .groupBy(F.col("blob").alias("scanned"))
        .agg(F.first("findings").alias("found"))
    )
    # hashed before the join, so that a caller who drops the text has only hashes shuffled
    key = tables.unused(versions, "blob")
    keyed = versions.withColumn(key, blob)
    found = F.coalesce(hits["found"], F.array().cast(_FINDINGS)).alias(name)
    kept = [keyed[c] for c in versions.columns if c != name]
    return keyed.join(hits, keyed[key] == hits["scanned"], "left").select(*kept, found)


def secret_report(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for all documents of a table folder.

    ``spans`` lists the findings as kind:start:end, and ``base_sha256`` is its
    hash. Without a ledger to continue, a new one is begun.
    """
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, ledger or new_run_dir(spark, "secret-ledger")).drop("text")
    names = F.array(*(F.lit(kind) for kind, _, _, _ in RULES))
    listed = F.transform("findings", lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"]))
    spans = F.array_join(listed, ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(n).alias(f"n_{rule[0]}") for n, rule in enumerate(RULES)),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )
