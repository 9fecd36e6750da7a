"""Short fingerprints of texts that estimate how alike two texts are.

One-permutation MinHash: every run of five words is hashed once; the hash's
top bits pick one of ``BINS`` bins, and each bin keeps its smallest hash. An
empty bin draws other bins in a random order that is its own until it finds an
occupied one, which it copies (optimal densification), so two texts with the
same occupied bins copy alike. The lowest byte of every bin is stored. Two unequal bins agree
on that byte once in 256 cases, which the likeness corrects for.

All steps are DataFrame expressions over one row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunekiln.llm.tables import read, save, text_or_empty
from tunekiln.operators.ranking import ranked_with_total

BINS = 128
WORDS = 5
SHIFT = 62 - (BINS.bit_length() - 1)
NEIGHBOUR_BLOCK = 200
DRAWS = 16


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bin(value: Column) -> Column:
    return F.shiftright(value, SHIFT)


def minhash_bins(text: Column) -> Column:
    """The lowest byte of each of the ``BINS`` bins, as an array of short.

    Words are split at ASCII white space; a text of fewer than five words is
    one run. A text without words gives an empty array."""
    def runs(words: Column) -> Column:
        hashes = F.transform(words, lambda w, i: F.shiftrightunsigned(
            F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WORDS)]), 2))
        return F.slice(hashes, 1, F.greatest(F.size(words) - WORDS + 1, F.lit(1)))

    # One more value per bin, its largest: it is the smallest only in an empty bin.
    tops = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                       lambda b: F.shiftleft((b + 1).cast("long"), SHIFT) - 1)

    def smallest(hashes: Column) -> Column:
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))

    def occupied(bins: Column) -> Column:
        return F.transform(bins, lambda h: F.when(F.shiftright(h + 1, SHIFT) == _bin(h), h))

    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    return _with(words, lambda w: F.when(F.size(w) == 0, F.array()).otherwise(
        F.transform(_with(occupied(_with(F.sort_array(F.concat(runs(w), tops)), smallest)), _filled),
                    lambda h: h.bitwiseAND(F.lit(255)))).cast("array<smallint>"))


def _filled(bins: Column) -> Column:
    """Null bins replaced by the occupied bin they draw. Where few bins are
    occupied, ``DRAWS`` draws can all miss; the occupied bins then take turns
    in an order of the empty bin's own."""
    def draw(b: Column, k: int) -> Column:
        return F.get(bins, F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int"))

    def first(found: Column, b: Column) -> Column:
        return F.array_min(F.transform(found, lambda h: F.struct(
            F.xxhash64(b, _bin(h)).alias("turn"), h.alias("hash"))))["hash"]

    return _with(F.array_compact(bins), lambda found: F.transform(bins, lambda h, b: F.coalesce(
        h, *[draw(b, k) for k in range(DRAWS)], first(found, b))))


def packed(bins: Column) -> Column:
    """The bins' bytes as one hexadecimal string."""
    return F.array_join(F.transform(bins, lambda b: F.lpad(F.hex(b), 2, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1. Two texts without words are
    alike (1); a text without words is unlike any other (0)."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(BINS)
    chance = 1 / 256
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
            .when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))))


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row; an input column of that name is
    replaced. Null counts as empty; texts without words get an empty string."""
    return docs.withColumn("fingerprint", packed(minhash_bins(text_or_empty(text_col))))


def ranked_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """Rows with ``doc_id`` and ``text``, with their ``rank`` by ascending id,
    and the number of ranks. Rows with equal ids follow each other by the hash
    of their text; equal rows share a rank. Only narrow keys are sorted."""
    digest = F.xxhash64("text")
    ranks, total = ranked_with_total(
        save(docs.select("doc_id", digest.alias("digest")).distinct(), "document-ids"),
        ["doc_id", "digest"])
    ranks = save(ranks.select(F.col("doc_id").alias("id"), "digest", "rank"), "document-ranks")
    ranked = docs.join(ranks, F.col("doc_id").eqNullSafe(F.col("id")) & (digest == F.col("digest")))
    return ranked.select(*docs.columns, "rank"), total


def with_next_document(ranked: DataFrame, total: int, columns: list[str]) -> DataFrame:
    """Ranked documents with the named columns of the next one as
    ``next_<column>``; the last one's next is the first.

    Documents meet in blocks of ``NEIGHBOUR_BLOCK`` ranks, to which the first
    row of the next block is added, so the texts need no global sort."""
    kept = [c for c in ranked.columns if c != "rank"]
    at = F.when(F.col("rank") == 0, F.lit(total)).otherwise(F.col("rank"))
    home = F.struct(F.floor(F.col("rank") / NEIGHBOUR_BLOCK).alias("block"),
                    F.col("rank").cast("long").alias("at"), F.lit(False).alias("guest"))
    guest = F.struct(F.floor((at - 1) / NEIGHBOUR_BLOCK).alias("block"), at.cast("long").alias("at"),
                     F.lit(True).alias("guest"))
    placed = ranked.select(*kept, F.explode(
        F.when(F.col("rank") % NEIGHBOUR_BLOCK == 0, F.array(home, guest)).otherwise(F.array(home)))
        .alias("place")).select(*kept, "place.*")
    following = Window.partitionBy("block").orderBy("at").rangeBetween(1, 1)
    return placed.select(*kept, "guest", *[
        F.first(c).over(following).alias(f"next_{c}") for c in columns]).where("not guest").drop("guest")


def run_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to the next document
    and to itself with its second half replaced by the start of the next."""
    docs = read(spark, tables_dir, "documents").select("doc_id", text_or_empty("text").alias("text"))
    ranked, total = ranked_documents(docs)
    ranked = ranked.withColumn("bins", minhash_bins(F.col("text")))
    rows = with_next_document(ranked, total, ["text", "bins"]).withColumn(
        "n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", "n_chars", F.sha2(edited, 256).alias("edited_sha256"),
                       "bins", minhash_bins(edited).alias("edited_bins"), "next_bins")
    return rows.select("doc_id", "n_chars", "edited_sha256", packed(F.col("bins")).alias("fingerprint"),
                       packed(F.col("edited_bins")).alias("edited_fingerprint"),
                       likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
                       likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))
