"""Telling the bulk of an extract from the few rows that loading has to look at closely.

Facts, rejections, controls and reconciliation all ask which rows repeat or have a fault. One pass
checks every row and lists the hashes of those rows' business keys, so no later pass has to look up
references to tell them apart. Hashes that collide only send a few more rows to the exact checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import in_calendar
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.master_data import REQUIRED_REFERENCES, MasterData
from tallyhouse.operators.profiling import BUSINESS_KEYS
from tallyhouse.operators.source_controls import (
    with_violation_flag,
    resolve_business_key,
)
from tallyhouse.operators.spreading import distinct_rows, repartition_for_grouping
from tallyhouse.session import computed_once, input_bytes, materialize

# A smaller extract is cheaper to compare whole.
MIN_EXTRACT_BYTES = 8 << 20
# Stored hashes are not compressed, so they grow less in memory than other tables of their size.
_BROADCAST_THRESHOLD_MULTIPLIER = 3


class Triage:
    """One extract in two parts, ``regular`` and ``doubtful``, which together hold every row."""

    def __init__(self, master: MasterData, table: str):
        self._master = master
        self._table = table

    @property
    def regular(self) -> DataFrame | None:
        """Faultless rows that are alone with their key; ``None`` if the extract is not split."""
        return None if self._doubtful_keys is None else self._part(regular=True)

    @computed_once
    def doubtful(self) -> DataFrame:
        """All other rows, repeats included."""
        if self._doubtful_keys is None:
            return self._master.extracts[self._table]
        return materialize(self._part(regular=False), "doubtful-rows")

    @property
    def doubtful_loadable(self) -> DataFrame:
        return self._master.loadable(self._table, self.doubtful)

    @property
    def rejected(self) -> DataFrame:
        return self._master.rejected(self._table, self.doubtful)

    def count_distinct_loadable(self) -> int:
        """The number of loadable ids, or of distinct loadable rows where there is no id."""
        rows = self.doubtful_loadable
        ids = {"transaction_id", "opportunity_id"}.intersection(rows.columns)
        found = distinct_rows(rows.select(*(ids or rows.columns))).count()
        if self._doubtful_keys is None:
            return found
        return (
            found + self._master.extracts[self._table].count() - self.doubtful.count()
        )

    @property
    def _in_calendar(self) -> Column:
        """Rows of other periods may be many. They are told by their period, and not listed."""
        dated = "period" in REQUIRED_REFERENCES[self._table]
        return in_calendar("period", self._master.calendar) if dated else F.lit(True)

    def _part(self, regular: bool) -> DataFrame:
        keys = self._doubtful_keys
        if fits_broadcast(keys, _BROADCAST_THRESHOLD_MULTIPLIER):
            keys = F.broadcast(keys)
        listed = F.xxhash64(*BUSINESS_KEYS[self._table]) == F.col("_hash")
        rows = self._master.extracts[self._table].join(keys, listed, "left")
        is_regular = self._in_calendar & F.isnull("_hash")
        return rows.filter(is_regular if regular else ~is_regular).drop("_hash")

    @computed_once
    def _doubtful_keys(self) -> DataFrame | None:
        extract = self._master.extracts[self._table]
        if input_bytes(extract) < MIN_EXTRACT_BYTES:
            return None
        current = extract.filter(self._in_calendar)
        screened, key = resolve_business_key(self._master, self._table, current)
        hashed = with_violation_flag(self._master, self._table, screened).select(
            F.xxhash64(*BUSINESS_KEYS[self._table]).alias("written"),
            F.xxhash64(*key).alias("loaded"),
            "faulty",
        )
        # An unlisted reference is loaded as null, so its row may meet one that was written so.
        # A plain explode would be given a filter that computes the hashes again.
        marks = hashed.selectExpr(
            "faulty OR written <> loaded AS suspect",
            "if(written = loaded, array(written), array(written, loaded)) AS hashes",
        ).select("suspect", F.explode_outer("hashes").alias("_hash"))
        doubt = F.expr("count(*) > 1 OR bool_or(suspect) AS doubtful")
        keys = repartition_for_grouping(marks, "_hash").groupBy("_hash").agg(doubt)
        return materialize(keys.filter("doubtful").select("_hash"), "doubtful-keys")
