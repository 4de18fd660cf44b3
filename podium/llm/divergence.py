"""How far apart the sources of each language are in their use of words.

Counts are pooled once, before the shuffle, per source and term. All pairs of sources are then compared by
cube partitioning: the shares of a language form a table of sources by terms, cut into blocks both
ways, and one cell compares two blocks of sources over one block of terms. Each slice of the table is copied
to the cells that need it; the partial divergences of a pair are added up along the terms. No task holds
more than one cell, however many sources or terms there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.text import row_blocks
from podium.sources.tables import read_table
from podium.workspace import cut_lineage

#: Words are runs of ASCII letters and characters outside ASCII.
_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Terms that a task holds before it hands its counts on.
HELD_TERMS = 200_000


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, added up per language and source within a task."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in counts.items():
            n = len(times)
            # The row without a term tells that the group occurs.
            terms = pa.array([None, *times], pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * (n + 1)), pa.array([source] * (n + 1)), terms, pa.array([0, *times.values()]), pa.array([0, *(docs[t] for t in times)])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for block in row_blocks(batches, "text", 1 << 20):
        for lang, source, text in zip(*(block.column(c).to_pylist() for c in ("lang", "source", "text"))):
            times, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            found = _TERM.findall(text.encode().lower())
            times.update(found)
            docs.update(set(found))
        if sum(len(t) for t, _ in counts.values()) > HELD_TERMS:
            yield from flush()
    yield from flush()


def _cell(sources_per_cell: int) -> Callable:
    """Partial divergences of all pairs of sources of one cell."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        lang, low, high = key[0].as_py(), key[2].as_py(), key[3].as_py()
        g, t, p = (rows.column(c).to_numpy() for c in ("g", "t", "p"))
        base = t < 0  # one row per source, with its share of terms that it lacks
        sources = np.sort(g[base])
        shares = np.empty((len(sources), int(rows.column("n_terms")[0].as_py())), np.int64)
        shares[np.searchsorted(sources, g[base])] = p[base][:, None]
        shares[np.searchsorted(sources, g[~base]), t[~base]] = p[~base]
        of_high = np.flatnonzero(sources // sources_per_cell == high)
        a, b, values = [], [], []
        for i in np.flatnonzero(sources // sources_per_cell == low):
            others = of_high[of_high > i]
            a.append(np.full(len(others), sources[i]))
            b.append(sources[others])
            values.append(np.abs(shares[others] - shares[i]).sum(1))
        columns = [np.concatenate(c).astype(np.int64) for c in (a, b, values)]
        return pa.table([pa.array([lang] * len(columns[0]), pa.string()), *columns], ["lang", "a", "b", "value"])

    return run


def source_divergence(
    docs: DataFrame,
    min_docs: int = 30,
    prior: int = 5,
    scale: int = 1_000_000_000,
    top_terms: int = 50,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    sources_per_cell: int = 64,
    terms_per_cell: int = 4096,
) -> DataFrame:
    """Compare the word use of every source with the other sources of its language.

    Each language keeps the terms that stand in ``min_docs`` of its documents. A source's share of a term is
    ``1 + floor(scale * (count + prior) / (total + prior * terms))``. Returns (``lang``, ``source``,
    ``part``, ``item``, ``value``, ``rank``): part ``pair`` has the summed difference of shares to each other
    source, greatest first; part ``term`` the ``top_terms`` terms that the source uses most above
    the whole language.

    Null languages, sources and texts count as empty ones. Sources without words are compared too; a
    language without kept terms has differences of 0. Repeated rows count as often as they stand; an
    empty table gives an empty result; other columns are ignored.
    """

    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    counted = rows.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    counts = cut_lineage(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = counts.filter("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    kept = cut_lineage(kept.select("lang", "term", "all"))

    # Per language: kept terms and their sum, blocks of terms and of sources.
    groups = counts.filter("term is null").select("lang", "source")
    of_lang = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    sums = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("total_all"))
    langs = of_lang.join(sums, "lang", "left").na.fill(0, ["terms", "total_all"])
    langs = langs.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("terms") / terms_per_cell)))
    langs = cut_lineage(langs.withColumn("source_blocks", F.ceil(F.col("sources") / sources_per_cell)))

    def share(count: str, total: str) -> Column:
        return (F.expr(f"(cast({scale} as decimal(18,0)) * ({count} + {prior})) div ({total} + {prior} * terms)") + 1).cast("long")

    part = F.pmod(F.xxhash64("term"), F.col("parts")).cast("long")
    placed = kept.join(langs, "lang").withColumn("part", part).withColumn("q", share("all", "total_all"))
    in_part = Window.partitionBy("lang", "part").orderBy("term")
    placed = cut_lineage(placed.select("lang", "term", "part", "q", (F.row_number().over(in_part) - 1).cast("long").alias("t")))
    used = cut_lineage(counts.select("lang", "source", "term", "n").join(placed, ["lang", "term"]))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = Window.partitionBy("lang").orderBy("source")  # one row per source
    sources = groups.join(totals, ["lang", "source"], "left").na.fill(0, ["total"]).join(langs, "lang")
    sources = cut_lineage(sources.withColumn("g", (F.row_number().over(in_lang) - 1).cast("long")))
    used = used.join(sources.select("lang", "source", "g", "total", "terms", "source_blocks"), ["lang", "source"]).withColumn("p", share("n", "total"))

    absent = sources.withColumn("n", F.lit(0)).select(
        "lang", "g", "source_blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(-1).cast("long").alias("t"),
        F.when(F.col("terms") > 0, share("n", "total")).otherwise(0).alias("p"),
    )
    table = used.select(absent.columns).union(absent).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)))
    sizes = placed.groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n_terms"))
    block = F.floor(F.col("g") / sources_per_cell)
    table = table.join(sizes, ["lang", "part"], "left").select(
        "lang", "part", F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"), "g", "t", "p", F.coalesce("n_terms", F.lit(0)).alias("n_terms")
    )
    partial = table.groupBy("lang", "part", "low", "high").applyInArrow(_cell(sources_per_cell), "lang string, a long, b long, value long")
    pairs = cut_lineage(partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = pairs.union(pairs.select("lang", "b", "a", "value"))
    names = [sources.select("lang", F.col("g").alias(k), F.col("source").alias(name)) for k, name in (("a", "source"), ("b", "item"))]
    pairs = pairs.join(names[0], ["lang", "a"]).join(names[1], ["lang", "b"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    above = used.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranked).union(above.withColumn("rank", ranked).filter(F.col("rank") <= top_terms))


def corpus_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of all documents, per language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
