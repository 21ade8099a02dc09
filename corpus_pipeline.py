"""From raw documents to tokenised training text, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a table. All but the
last return documents with the columns they were given. ``run`` writes each
stage's table to the shared work folder and goes on from what was written, so
a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.llm import language, mixing, secret_ledger, shingle_join, subwords, tables
from featurestream.session import new_run_dir

MASK = "[SECRET]"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the table's own labels teach.

    Texts that are null, hold no letters or are clearly unlike every language
    for their length go. With no labels at all nothing can be told apart, and every text
    with letters stays.
    """
    langs, prototypes = language.learn(docs.select("doc_id", "text", "lang"))
    if not langs:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return docs.where(language.may_be_known(F.col("text"), prototypes))


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, written down so that it stays the same, and that column's name."""
    path, row = new_run_dir(spark, "numbered"), tables.unused(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest doc_id; null comes last."""
    rows, row = numbered(spark, docs)
    groups = shingle_join.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row)
    kept = (
        groups.select(F.col("doc_id").alias(row), F.col("component_id").alias("group"))
        .join(rows.select(row, "doc_id"), row)
        .groupBy("group")
        .agg(F.min(place).alias("place"))
        .select(f"place.{row}")
    )
    return rows.join(kept, row, "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret, and n_chars counted again."""
    name = tables.unused(docs, "findings")
    found = secret_ledger.scan_versions(docs, new_run_dir(spark, "secret-ledger"), name)
    before = F.transform(
        name, lambda x, i: F.greatest(F.lit(0), F.array_max(F.transform(F.slice(name, F.lit(1), i), lambda y: y["end"])))
    )
    parts = F.zip_with(
        name, before,
        lambda x, upto: F.concat(
            F.substring(F.col("text"), (upto + 1).cast("int"), F.greatest(F.lit(0), x["start"] - upto).cast("int")),
            F.when(x["start"] >= upto, MASK).otherwise(""),
        ),
    )
    last = F.array_max(F.transform(name, lambda x: x["end"]))
    rest = F.substring(F.col("text"), (last + 1).cast("int"), F.length("text"))
    masked = found.withColumn("text", F.when(F.size(name) > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes its words, to the nearest whole number.

    Documents of sources above their target may go, those of sources below it
    may come up to three times. Documents without words go.
    """
    rows, row = numbered(spark, docs)
    sizes, pieces = mixing.mix(rows, row=row)
    taken = pieces.groupBy("row").agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    times, time = tables.unused(rows, "times"), tables.unused(rows, "time")
    repeats = sizes.join(taken, "row").select(
        F.col("row").alias(row), F.round(F.col("taken") / F.col("size")).cast("int").alias(times)
    )
    copies = rows.join(repeats.where(F.col(times) > 0), row)
    return copies.withColumn(time, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns)


def sampled_subwords(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Two distinct subword segmentations of every document."""
    return subwords.sample_segmentations(docs, subwords.default_model())


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scan", without_secrets),
    ("source mixing", mixed_sources),
    ("subword sampling", sampled_subwords),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's table for the documents of a table folder."""
    folder = new_run_dir(spark, "corpus")
    docs = tables.read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
