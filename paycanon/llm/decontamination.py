"""Find benchmark passages in documents by a rarity-ordered prefix join on word shingles."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycanon.llm.tables import with_small_side, write_shared

#: Consecutive words of a benchmark item that count as a leak.
WINDOW_WORDS = 13
#: Words of the shingles that candidates are looked up by.
SHINGLE_WORDS = 4
#: Benchmark windows matched in one pass over the documents; they are sent to every executor.
WINDOWS_PER_PASS = 200_000

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of ASCII letters and digits and
    of all characters beyond ASCII, with A-Z lower-cased.  Any 13 consecutive words of an
    item are a passage; an item with fewer words is one passage; null and wordless texts
    have none.  Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    passage), ``n_items`` (items with a passage in it), ``items_sha256`` (of their ids as
    sorted strings, comma-joined) and ``contaminated`` (some word is hit, and at least 5
    percent of all).  Items without an id hit words but are not listed.  Documents are
    told apart by ``doc_id``: hits of repeated rows count once.

    To contain a passage a document must contain the passage's rarest shingle.  So the
    benchmark's shingles are counted over all documents, each passage is indexed by its
    rarest one only, and where a document has that shingle the passage is compared word
    by word at the one position that fits.
    """
    texts = documents.select("doc_id", "text")
    windows = write_shared(_windows(benchmark), "benchmark-windows")
    passes = -(-windows.count() // WINDOWS_PER_PASS)
    hits = None
    for k in range(passes):
        part = windows.where(F.pmod("passage", F.lit(passes)) == k)
        found = _hits(texts, part)
        hits = found if hits is None else hits.unionByName(found)
    counted = texts.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    nothing = F.array().cast("array<string>")
    if hits is None:
        joined = counted.withColumns({"n_hit": F.lit(0).cast("long"), "items": nothing})
    else:
        joined = counted.join(_per_document(write_shared(hits, "benchmark-hits"), windows), "doc_id", "left")
    items = F.coalesce("items", nothing)
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones."""
    found = write_shared(contamination(documents, benchmark).where("contaminated").select("doc_id").distinct(), "contaminated")
    return documents.join(with_small_side(found, found.count()), "doc_id", "left_anti").select(documents.columns)


def _words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _NOT_WORD), "")


def _shingle(words: str, at: Column, width: int) -> Column:
    return F.xxhash64(F.lit(width), *(F.get(F.col(words), at + k) for k in range(width)))


def _windows(benchmark: DataFrame) -> DataFrame:
    """Every distinct passage with the ids of its items."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("all")).where("size(all) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - WINDOW_WORDS + 1)))
    return (
        items.select("item_id", "all", starts.alias("start"))
        .groupBy(F.slice("all", F.col("start"), WINDOW_WORDS).alias("words"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .withColumn("passage", F.xxhash64("words"))
    )


def _positions(texts: DataFrame, widths: list[int]) -> DataFrame:
    """All shingles of the given widths with their documents and positions."""
    placed = texts.select("doc_id", _words(F.col("text")).alias("all")).where("size(all) > 0").select(
        "doc_id", "all", F.explode(F.sequence(F.lit(0), F.size("all") - 1)).alias("at"))
    if len(widths) == 1:
        return placed.withColumn("shingle", _shingle("all", F.col("at"), widths[0]))
    return placed.withColumn("shingle", F.explode(F.array(*(_shingle("all", F.col("at"), w) for w in widths))))


def _hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where passages occur: document, first word, length and passage."""
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    widths = sorted(r[0] for r in windows.select(width).distinct().collect())  # at most SHINGLE_WORDS values
    offsets = F.explode(F.sequence(F.lit(0), F.size("words") - width))
    shingle = F.coalesce(*(F.when(width == w, _shingle("words", F.col("offset"), w)) for w in widths))
    shingles = windows.select("words", "passage", offsets.alias("offset")).withColumn("shingle", shingle)
    positions = _positions(texts, widths)
    frequency = write_shared(
        positions.join(F.broadcast(shingles.select("shingle").distinct()), "shingle", "left_semi")
        .groupBy("shingle").agg(F.count("*").alias("n")), "shingle-counts",
    )
    # A shingle that no document holds is the rarest of all: its passages occur nowhere.
    rarest = (
        shingles.join(frequency, "shingle", "left")
        .groupBy("words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("least"),
                              F.first("passage").alias("passage"))
        .where("least.n > 0").select("words", "passage", "least.shingle", "least.offset")
    )
    start = F.col("at") - F.col("offset")
    return (
        positions.join(F.broadcast(rarest), "shingle")
        .where((start >= 0) & (start + F.size("words") <= F.size("all")))
        .where(F.slice("all", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words"))
        .select("doc_id", start.alias("start"), F.size("words").alias("length"), "passage")
    )


def _per_document(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Count the words under a document's hits, which may overlap, and collect the items."""
    places = hits.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    words = places.select("doc_id", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    items = (
        hits.select("doc_id", "passage").distinct().join(windows.select("passage", "items"), "passage")
        .select("doc_id", F.explode_outer("items").alias("item"))
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return words.join(items, "doc_id")
