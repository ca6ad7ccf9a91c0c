"""Remove lines that repeat earlier ones, exactly or within a few edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycanon.llm.tables import with_small_side, write_shared
from paycanon.operators.components import connected_components

#: Shingle hashes that stand for a text when copies of it are looked for.
SKETCH_HASHES = 16


def drop_repeated_lines(documents: DataFrame, max_edits: int = 2, min_chars: int = 40, min_equal_chars: int = 12) -> DataFrame:
    """Remove from each text the lines that repeat an earlier line, leaving its first occurrence.

    ``documents`` needs ``doc_id`` and ``text``; all columns are returned, with
    ``removed_lines`` added (an existing column of that name is replaced).  Lines end at
    line feeds and are ordered by ``doc_id``, then by place.  A line repeats an earlier one
    if it takes at most ``max_edits`` inserted, deleted or replaced characters to make them
    equal.  Lines under ``min_chars`` characters repeat only equal ones, as a few edits can
    make another line of them; those under ``min_equal_chars``, a word or two, are kept: they
    recur by chance.  Null and empty texts stay as they are; rows without a ``doc_id`` take no part; rows with the same
    ``doc_id`` and text are treated alike.  A text whose lines all go becomes empty.

    Of two lines within ``max_edits`` edits, the longer contains at least one of the
    shorter's ``max_edits + 1`` segments unchanged and nearly in place.  So lines meet where
    a substring equals a segment of a line of fitting length.  They are first compared with
    the earliest line they meet; only those that this leaves undecided are compared with the
    others.  Equal lines are told by their digests and count as one throughout.  The edit
    distance is computed only in the band that ``max_edits`` leaves open.
    """
    if min_chars < 3 * (max_edits + 1):
        raise ValueError("lines must be long enough to be cut into max_edits + 1 segments")
    marks = "".join(["marks", *documents.columns])  # longer than any column's name
    lines = (
        documents.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.char_length("line") >= min(min_equal_chars, min_chars)).where(F.col("line").rlike(r"\S"))
        .select(F.struct("doc_id", "at").alias("place"), "line", F.unhex(F.md5("line")).alias("key"))
    )
    places = write_shared(lines.select("place.doc_id", "place.at", "key"), "line-places")
    repeated = places.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    similar = _similar_to_earlier(lines.where(F.char_length("line") >= min_chars), max_edits)
    marked = repeated.join(similar.withColumn("similar", F.lit(True)), "key", "full_outer").select("key", "first", "similar")
    removed = write_shared(
        places.join(marked, "key").where("similar OR first <> struct(doc_id, at)")
        .groupBy("doc_id").agg(F.collect_set(_mark(F.col("at"), F.col("key"))).alias(marks)), "removed-lines",
    )
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(marks, _mark(at, F.unhex(F.md5(line)))))
    text = F.when(F.col(marks).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != "removed_lines"]
    return documents.drop("removed_lines").join(with_small_side(removed, removed.count()), "doc_id", "left").select(
        *columns, F.coalesce(F.size(marks), F.lit(0)).alias("removed_lines"))


def without_equal_texts(documents: DataFrame) -> DataFrame:
    """``documents`` without those whose text equals that of one with a smaller ``doc_id``; null texts equal none."""
    keyed = write_shared(documents.where("text IS NOT NULL").select("doc_id", F.unhex(F.md5("text")).alias("key")), "text-keys")
    repeated = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = write_shared(keyed.join(repeated, "key").where("doc_id > first").select("doc_id", "key"), "equal-texts").distinct()
    x, y = documents.alias("x"), with_small_side(copies, copies.count()).alias("y")
    same = (F.col("x.doc_id") == F.col("y.doc_id")) & (F.unhex(F.md5("x.text")) == F.col("y.key"))
    return x.join(y, same, "left_anti").select(documents.columns)


def groups_of_copies(documents: DataFrame, width: int = 5) -> DataFrame:
    """Documents that largely repeat the words of others: ``doc_id`` and ``group``, the smallest ``doc_id`` of such documents.

    A text is known by the ``SKETCH_HASHES`` smallest hashes of its runs of ``width`` words.  It
    is grouped with a document that is the first to have at least half of them.  This is an
    estimate: it finds nearly all texts that have three of four runs in common, and some others.
    The smallest ``doc_id`` of a group, and documents like no other, are not returned.
    """
    usable = documents.where("doc_id IS NOT NULL").where(F.col("text").rlike(r"\S"))
    words = usable.select("doc_id", F.split(F.lower("text"), r"\s+").alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    runs = F.transform(starts, lambda k: F.xxhash64(*[F.get("words", k + i) for i in range(width)]))
    sketches = words.select("doc_id", F.slice(F.sort_array(F.array_distinct(runs)), 1, SKETCH_HASHES).alias("sketch"))
    first = F.min("doc_id").over(Window.partitionBy("hash"))
    # Spark would filter the input of explode for arrays that are not empty, and split a text anew for each word there.
    links = (
        sketches.select("doc_id", F.size("sketch").alias("hashes"), F.explode_outer("sketch").alias("hash"))
        .withColumn("first", first).where("first < doc_id")
        .groupBy("doc_id", "hashes", "first").agg(F.count("*").alias("shared")).where("2 * shared >= hashes")
    )
    return connected_components(links.select("doc_id", "first")).where("node <> component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("group"))


def _mark(at: Column, key: Column) -> Column:
    """A line's number with the digest of its text."""
    return F.concat(F.encode(at.cast("string"), "UTF-8"), key)


def with_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """Each line once for every hash of its own segments and of its substrings that may equal those of a line up to ``max_edits`` shorter.

    The places to look at are exploded first and hashed one to a row, which
    keeps the generated code small enough for the JVM to compile.
    """
    parts = max_edits + 1
    probes = [
        F.struct(F.lit(part).alias("part"), F.lit(shorter).alias("shorter"), F.lit(shift).alias("shift"))
        for shorter in range(parts) for part in range(parts)
        for shift in range(max(-part, shorter - max_edits + part), min(part, shorter + max_edits - part) + 1)
    ]
    part, length = F.col("probe.part"), F.col("chars") - F.col("probe.shorter")
    size, longer = F.floor(length / parts).cast("int"), length % parts  # the last segments are one longer
    start = size * part + F.greatest(F.lit(0), longer + part - parts) + 1
    width = size + F.when(longer + part >= parts, 1).otherwise(0)
    segment = F.xxhash64(part, length, F.substring("line", start + F.col("probe.shift"), width))
    return (
        lines.withColumn("chars", F.char_length("line")).select("*", F.explode(F.array(*probes)).alias("probe"))
        .select(*lines.columns, segment.alias("segment"))
    )


def _similar_to_earlier(lines: DataFrame, max_edits: int) -> DataFrame:
    """Keys of the lines within ``max_edits`` edits of an earlier, different line.

    Segments travel with a number for their line, once; the text of a line is only
    looked up when it is known to share a segment with another line.
    """
    numbered = lines.withColumn("id", F.xxhash64("key"))
    segments = with_segments(numbered.select("line", "id"), max_edits).select("segment", "id")
    same = Window.partitionBy("segment")
    meeting = write_shared(
        segments.withColumns({"low": F.min("id").over(same), "high": F.max("id").over(same)}).where("low < high")
        .select("segment", "id").distinct(), "shared-segments",
    )
    ids = write_shared(meeting.select("id").distinct(), "meeting-ids")
    texts = (
        numbered.join(with_small_side(ids, ids.count()), "id", "left_semi")
        .groupBy("id", "key").agg(F.min("place").alias("place"), F.first("line").alias("line"))
    )
    members = write_shared(meeting.join(texts, "id").drop("id"), "meeting-lines")
    first = members.groupBy("segment").agg(F.min(F.struct("place", "line")).alias("x"))
    close = F.levenshtein("x.line", "y.line", max_edits) >= 0  # -1 beyond the threshold
    earlier = F.col("x.place") < F.col("y.place")
    decided = write_shared(
        members.alias("y").join(first, "segment").where(earlier & close).select("key").distinct(), "lines-near-first")
    x, y = members.alias("x"), members.join(decided, "key", "left_anti").alias("y")
    # The comparison is part of the join, so pairs that merely meet are never rows.
    others = x.join(y, (F.col("x.segment") == F.col("y.segment")) & earlier & close).select("y.key").distinct()
    return decided.unionByName(others)
