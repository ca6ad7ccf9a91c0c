"""Audit copies of web archives with Merkle trees over their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycanon.llm.tables import write_shared

#: Widths of the offset ranges, as powers of two, from the leaves up: 1 MiB to 16 TiB, 64 children each.
RANGE_BITS = (20, 26, 32, 38, 44)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Hash the records of archives into one tree per archive.

    ``records`` needs ``archive`` (name), ``offset`` (of the record's first byte) and
    ``content`` (bytes or text).  Returns the levels from the records up to the roots, each
    with ``archive``, ``node`` (the offset, then the number of an offset range, 0 at the
    root), ``length`` (records only) and ``digest``.  A range's digest covers the ordered
    numbers and digests of its children, so it needs no more than 64 of them, or the records
    that start within 1 MiB.  Null contents count as empty ones; rows without an archive or
    offset stand together under null.  Repeated rows count: a record stored twice differs
    from one stored once.
    """
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    leaves = write_shared(
        records.select("archive", F.col("offset").cast("long").alias("node"), F.octet_length(content).cast("long").alias("length"),
                       F.unhex(F.sha2(content, 256)).alias("digest"))
        .groupBy("archive", "node", "length", "digest").agg(F.count("*").alias("copies"))
        .groupBy("archive", "node").agg(
            F.max("length").alias("length"),
            _combined(F.struct("length", "digest", "copies"), F.concat_ws(":", F.hex("digest"), "length", "copies")),
        ), "fixity-records",
    )
    levels = [leaves]
    for below, bits in zip((0, *RANGE_BITS), RANGE_BITS):
        levels.append(write_shared(_parents(levels[-1], F.shiftright("node", bits - below)), "fixity-ranges"))
    levels.append(write_shared(_parents(levels[-1], F.lit(0).cast("long")), "fixity-roots"))
    return levels


def audit(primary: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Locate the records in which two trees from ``hash_tree`` differ.

    Roots are compared first; each further level is read only below nodes that differ.
    Returns ``archive``, ``offset``, ``fault`` (``changed``, ``missing`` from the replica or
    ``extra`` in it), and the ``length`` and ``digest`` in both.  Equal trees give no rows.
    """
    steps = [*(b - a for a, b in zip((0, *RANGE_BITS), RANGE_BITS)), None]
    differing = None
    for depth in range(len(primary) - 1, -1, -1):
        a, b = primary[depth], replica[depth]
        if differing is not None:
            parent = F.lit(0).cast("long") if steps[depth] is None else F.shiftright("node", steps[depth])
            a, b = (_below(side, parent, differing) for side in (a, b))
        differing = write_shared(_differences(a, b, with_length=depth == 0), "fixity-differences")
    fault = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return differing.select(
        "archive", F.col("node").alias("offset"), fault.alias("fault"), "length", "replica_length",
        F.lower(F.hex("digest")).alias("digest"), F.lower(F.hex("replica_digest")).alias("replica_digest"))


def _combined(order: Column, content: Column) -> Column:
    """One digest over a group's rows in the given order."""
    rows = F.array_sort(F.collect_list(F.struct(order.alias("order"), content.alias("content"))))
    return F.unhex(F.sha2(F.array_join(rows["content"], ","), 256)).alias("digest")


def _parents(level: DataFrame, parent: Column) -> DataFrame:
    labelled = F.concat_ws(":", F.hex("digest"), F.coalesce(F.col("node").cast("string"), F.lit("-")))
    return (
        level.select("archive", parent.alias("parent"), "node", "digest")
        .groupBy("archive", "parent").agg(_combined(F.col("node"), labelled))
        .select("archive", F.col("parent").alias("node"), "digest")
    )


def _below(level: DataFrame, parent: Column, differing: DataFrame) -> DataFrame:
    above = differing.select(F.col("archive").alias("in_archive"), F.col("node").alias("in_node"))
    return level.join(above, level["archive"].eqNullSafe(F.col("in_archive")) & parent.eqNullSafe(F.col("in_node")), "left_semi")


def _differences(a: DataFrame, b: DataFrame, with_length: bool) -> DataFrame:
    x, y = a.alias("x"), b.alias("y")
    same = F.col("x.archive").eqNullSafe(F.col("y.archive")) & F.col("x.node").eqNullSafe(F.col("y.node"))
    lengths = [F.col("x.length"), F.col("y.length").alias("replica_length")] if with_length else []
    return x.join(y, same, "full_outer").where(~F.col("x.digest").eqNullSafe(F.col("y.digest"))).select(
        F.coalesce("x.archive", "y.archive").alias("archive"), F.coalesce("x.node", "y.node").alias("node"),
        F.col("x.digest"), F.col("y.digest").alias("replica_digest"), *lengths)
