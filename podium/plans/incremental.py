"""Medallion zones kept up to date file by file, without rebuilding them.

Every run writes its additions to all zones under a run name of its own: bronze rows of the files not
applied before, silver rows not seen before, and the gold groups that these change. One log entry,
written last, makes them visible together. A run that stops before it leaves folders that readers
ignore, and its files are taken up by the next run.

Gold groups are kept as sums and counts. New results are joined with all biographies, and results that were
there before with the new biographies, so both sides may grow in any order.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.numbers import finite_decimal
from podium.operators.cleaning import refine
from podium.operators.joins import null_safe_join
from podium.plans.medallion import BIO, RESULTS
from podium.schemas import GOLD_KEYS, TABLE_SCHEMAS
from podium.sources.landing import parse_landed
from podium.sources.tables import read_if_written, read_table
from podium.workspace import new_run_folder

_SUMS = ["n_rows", "sum_height", "n_height", "sum_weight", "n_weight"]


def _group_sums(*parts: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Sums and counts per gold group over all parts, each of them results to join with biographies."""
    pairs = []
    for results, bio in parts:
        per_athlete = results.groupBy("athlete_id", "sport", "medal", "country_noc").agg(F.count(F.lit(1)).alias("n"))
        measured = bio.select("athlete_id", "sex", finite_decimal("height").alias("height"), F.col("weight").cast("double").alias("weight"))
        pairs.append(per_athlete.join(measured, "athlete_id"))
    sums = [F.sum("n").alias("n_rows")]
    for m in ("height", "weight"):
        sums += [F.sum(F.col(m) * F.col("n")).alias(f"sum_{m}"), F.sum(F.when(F.col(m).isNotNull(), F.col("n"))).alias(f"n_{m}")]
    return reduce(DataFrame.union, pairs).groupBy(*GOLD_KEYS).agg(*sums)


class MedallionStore:
    """Bronze, silver and gold zones under ``root`` with a log of the files they hold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        """One row per applied file: its name, run and the run's number."""
        rows = read_if_written(self.spark, f"{self.root}/log")
        return rows if rows is not None else self.spark.createDataFrame([], "file_name string, run string, step long")

    def _zone(self, zone: str) -> DataFrame | None:
        """Rows of a zone from finished runs, None before the first."""
        rows = read_if_written(self.spark, f"{self.root}/{zone}")
        return rows if rows is None else rows.join(self.log().select("run", "step").distinct(), "run")

    def bronze(self, table: str) -> DataFrame:
        return self._zone(f"bronze/{table}").select(*TABLE_SCHEMAS[table].fieldNames())

    def silver(self, table: str) -> DataFrame:
        return self._zone(f"silver/{table}").select(*TABLE_SCHEMAS[table].fieldNames())

    def _gold_sums(self) -> DataFrame | None:
        """The latest sums of every group."""
        rows = self._zone("gold")
        if rows is None:
            return None
        latest = rows.groupBy(*GOLD_KEYS).agg(F.max_by(F.struct(*_SUMS, "timestamp"), "step").alias("last"))
        return latest.select(*GOLD_KEYS, "last.*")

    def gold(self) -> DataFrame:
        """Average height and weight per group; ``timestamp`` is the run that last changed it."""
        means = [(F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(f"avg_{m}") for m in ("height", "weight")]
        return self._gold_sums().select("sport", "medal", "sex", "country_noc", *means, "timestamp")

    def start(self, bio: DataFrame, results: DataFrame) -> None:
        """Make the zones from whole bronze tables."""
        self._run({BIO: bio, RESULTS: results}, self.spark.createDataFrame([(None,)], "file_name string"))

    def apply(self, files: DataFrame) -> int:
        """Bring the landed files not applied before into all zones; return their number.

        A file is known by its name. Offered twice in one call, its earliest landed copy counts.
        """
        earliest = F.min_by(F.struct(*files.columns), F.struct("landed_at", "content"))
        named = files.groupBy("file_name").agg(earliest.alias("copy")).select("copy.*")
        new = named.join(self.log().select("file_name"), "file_name", "left_anti").persist()
        try:
            if n := new.count():
                self._run({t: parse_landed(new, t, TABLE_SCHEMAS[t]) for t in (BIO, RESULTS)}, new.select("file_name"))
            return n
        finally:
            new.unpersist()

    def _run(self, tables: dict[str, DataFrame], files: DataFrame) -> None:
        run = f"r{uuid.uuid4().hex}"
        before, added = {}, {}
        for table, rows in tables.items():
            columns = TABLE_SCHEMAS[table].fieldNames()
            path = f"{self.root}/bronze/{table}/run={run}"
            rows.select(*columns).write.parquet(path)
            # The empty key never occurs; it makes the column non-null. The join below would otherwise filter nulls
            # before the rows are deduplicated, on one of its sides only, and both would shuffle them.
            row_key = F.coalesce(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), F.lit(b"")).alias("row_key")
            fresh = refine(self.spark.read.parquet(path)).select("*", row_key)
            known = self._zone(f"silver/{table}")
            if known is not None:
                # The old rows are only scanned for the new keys, so they need no shuffle when these are few.
                repeated = known.select("row_key").join(fresh.select("row_key"), "row_key", "left_semi")
                fresh = fresh.join(repeated, "row_key", "left_anti")
                before[table] = known
            path = f"{self.root}/silver/{table}/run={run}"
            fresh.write.parquet(path)
            added[table] = self.spark.read.parquet(path)
        self._refresh_gold(before, added, f"{self.root}/gold/run={run}")
        step = self.log().agg(F.coalesce(F.max("step") + 1, F.lit(0))).first()[0]
        self._commit(files.select("file_name", F.lit(run).alias("run"), F.lit(step).cast("long").alias("step")))

    def _refresh_gold(self, before: dict[str, DataFrame], added: dict[str, DataFrame], path: str) -> None:
        columns = ["athlete_id", "sex", "height", "weight"]
        new_bio, all_bio = added[BIO].select(*columns), added[BIO].select(*columns)
        if BIO in before:
            all_bio = all_bio.union(before[BIO].select(*columns))
        parts = [(added[RESULTS], all_bio)]
        if RESULTS in before:
            parts.append((before[RESULTS].join(new_bio.select("athlete_id"), "athlete_id", "left_semi"), new_bio))
        changed = _group_sums(*parts)
        old = self._gold_sums()
        if old is not None:
            old = old.select(*GOLD_KEYS, *[F.col(c).alias(f"old_{c}") for c in _SUMS])
            totals = [F.coalesce(F.col(c) + F.col(f"old_{c}"), c, f"old_{c}").alias(c) for c in _SUMS]
            changed = null_safe_join(changed, old, GOLD_KEYS, how="left").select(*GOLD_KEYS, *totals)
        changed.withColumn("timestamp", F.current_timestamp()).write.parquet(path)

    def _commit(self, entries: DataFrame) -> None:
        # Only the entries go to one task; coalescing would bring it the contents of all files, too.
        entries.repartition(1).write.mode("append").parquet(f"{self.root}/log")


def medallion_incremental_run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Gold statistics after all landed files have come into zones made from the exported tables.

    With the ``work_dir`` of an earlier run only files that it has not applied are read.
    """
    store = MedallionStore(spark, work_dir or new_run_folder(spark, "medallion"))
    if store.log().isEmpty():
        store.start(*(read_table(spark, tables_dir, t) for t in (BIO, RESULTS)))
    store.apply(read_table(spark, tables_dir, "landing_csv"))
    return store.gold()
