"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before it
kept and ``sf_dir`` the folder with the tables, and returns documents with their
original columns; the last returns the places of their pieces in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycanon.llm.decontamination import without_contaminated
from paycanon.llm.line_dedup import drop_repeated_lines, groups_of_copies, without_equal_texts
from paycanon.llm.near_duplicates import keep_one_of_each
from paycanon.llm.quality import keep_good
from paycanon.llm.queries import pack
from paycanon.llm.tables import with_small_side, write_shared


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact copies as a whole, then repeated lines and the documents of which nothing is left.

    Near copies share most of their lines.  If a copy lost these it would no longer resemble its
    original and stay as a fragment, so a document and its copies are read as one:
    a line that they have at the same place is no repeat.  The next stage then finds them whole.
    """
    distinct = without_equal_texts(docs)
    groups = write_shared(groups_of_copies(distinct), "copies")
    others = [F.col(f"d.`{c}`") for c in docs.columns if c != "text"]
    grouped = distinct.alias("d").join(with_small_side(groups, groups.count()).alias("g"), F.col("d.doc_id") == F.col("g.doc_id"), "left")
    found = drop_repeated_lines(write_shared(grouped.select(
        F.coalesce("g.group", "d.doc_id").alias("doc_id"), F.col("d.text").alias("text"), F.struct(*others).alias("others")), "grouped-texts"))
    values = {c: F.col(f"others.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(values["n_chars"])
        values["n_chars"] = changed.cast(docs.schema["n_chars"].dataType)
    return found.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(*[values[c].alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote benchmark items."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack(docs)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; what a stage returns is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_shared(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
