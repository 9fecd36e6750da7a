"""Mixing corpus sources to target weights by Poisson replication.

A source's target share and its size give a mean repetition rate: how often
each of its documents should occur in the mix. Each document then draws its
own count from a Poisson distribution with that mean. The draw inverts the
distribution at a number hashed from the seed and the document, so it needs no
coordination between tasks, and a rerun or a recomputed partition draws the
same. The copies are put in one global random order. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekiln.llm.tables import read, save, text_or_empty, whole_row

TEMPERATURE = 0.7
EPOCHS = 2.0


def poisson_table(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... for a Poisson mean, as an array that reaches
    twelve standard deviations past the mean. Logarithms keep large means
    from underflowing."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("sum"),
                     F.array(F.exp(-mean)).alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k)
        total = acc["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"),
                        F.concat(acc["sums"], F.array(total)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step)["sums"]


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     temperature: float = TEMPERATURE, epochs: float = EPOCHS,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per source: ``size`` (characters), ``weight``, its mean repetition
    ``rate`` and the Poisson table of that rate.

    ``weights`` gives target weights by source name; they need not sum to 1.
    A source that it does not name has weight 0. Without ``weights``, a
    source weighs its size to the power ``temperature``. The mix has
    ``epochs`` times the characters of the sources that have weight.
    A null source counts as one source named null.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        F.sum(F.char_length(text_or_empty(text_col)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(temperature))
    else:
        named = sizes.sparkSession.createDataFrame(
            [(name, float(w)) for name, w in weights.items()], "source string, weight double")
        sizes, weight = sizes.join(named, "source"), F.col("weight")
    weighted = save(sizes.withColumn("weight", weight), "source-sizes")
    total = weighted.where("weight > 0").agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * total[0] / total[1] if total[1] else 0.0
    return (weighted.where("weight > 0")
            .withColumn("rate", F.lit(scale) * F.col("weight") / F.col("size"))
            .select("source", "size", "weight", "rate", poisson_table(F.col("rate")).alias("table")))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                temperature: float = TEMPERATURE, epochs: float = EPOCHS, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """Repeat each document by its Poisson count and shuffle the mix.

    Returns the input columns, ``copy`` (from 1) and ``position_key``, a hash
    that orders the whole mix at random; input columns of these names are
    replaced. A document that draws 0 is absent. Rows with equal id and text
    draw equal counts. Null texts count as empty. See ``repetition_rates``
    for the weights.
    """
    docs = docs.drop("copy", "position_key")
    rates = save(repetition_rates(docs, weights, temperature, epochs, source_col, text_col),
                 "source-rates").select(F.col("source").alias("rate_source"), "table")
    drawn = F.xxhash64(F.lit(seed), F.col(id_col), text_or_empty(text_col))
    uniform = F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))
    rows = docs.select(whole_row(docs).alias("doc"), drawn.alias("drawn"), uniform.alias("u"),
                       F.col(source_col).cast("string").alias("source"))
    counted = rows.join(rates, F.col("source").eqNullSafe(F.col("rate_source"))).select(
        "doc", "drawn", F.size(F.filter("table", lambda p: p <= F.col("u"))).alias("n"))
    copies = counted.where("n > 0").select(
        "doc", "drawn", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    return (copies.select("doc.*", "copy",
                          F.xxhash64(F.lit(seed + 1), "drawn", "copy").alias("position_key"))
            .orderBy("position_key"))


def run_source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed by source with size-tempered weights."""
    return mix_sources(read(spark, tables_dir, "documents"))
