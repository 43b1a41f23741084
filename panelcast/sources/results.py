"""The result table: sink contract, id assignment, append / overwrite / upsert.

The result table stores one row per scored panel row with a serial ``id``.
Its contract: non-NULL symbol of at most 20 characters, non-NULL date, and
the two EPS columns as ``decimal(10,4)``.  Rows that cannot meet it are set
aside in a quarantine table with a reason instead of failing the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.feeds import RESULTS
from panelcast.sources.tables import VersionedTable

MAX_SYMBOL_LENGTH = 20
EPS_LIMIT = 1_000_000
RESULT_VALUE_COLUMNS = [
    "company_symbol", "date", "reported_eps", "estimated_eps", "net_income", "sales", "average_shares",
    "income_from_continuing_operations", "predicted_eps", "difference",
]
RESULT_COLUMNS = ["id", *RESULT_VALUE_COLUMNS]


def _eps_problem(c: str) -> F.Column:
    x = F.col(c).cast("double")
    rounded = F.round(x, 4)
    return F.coalesce(F.isnan(x), F.lit(False)) | F.coalesce(F.abs(rounded) >= EPS_LIMIT, F.lit(False))


def conform_reason() -> F.Column:
    """Why a result-shaped row cannot be stored, or NULL when it can."""
    sym = F.col("company_symbol")
    return (
        F.when(sym.isNull(), F.lit("null_symbol"))
        .when(F.char_length(sym) > MAX_SYMBOL_LENGTH, F.lit("symbol_too_long"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(_eps_problem("reported_eps"), F.lit("reported_eps_out_of_range"))
        .when(_eps_problem("estimated_eps"), F.lit("estimated_eps_out_of_range"))
    )


def conform_results(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows meeting the sink contract with EPS as decimal(10,4), rejected rows with a reason).

    EPS values are rounded half away from zero to four decimals; NULL stays
    NULL.  Every other column passes unchanged.
    """
    tagged = rows.withColumn("__reason", conform_reason())
    good = tagged.where(F.col("__reason").isNull()).drop("__reason")
    good = good.withColumns({
        "reported_eps": F.round(F.col("reported_eps").cast("double"), 4).cast("decimal(10,4)"),
        "estimated_eps": F.round(F.col("estimated_eps").cast("double"), 4).cast("decimal(10,4)"),
    })
    rejected = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return good, rejected


def with_new_ids(batch: DataFrame, after: F.Column | int) -> DataFrame:
    """Give every row a unique id greater than ``after``.

    ``monotonically_increasing_id`` is unique and increasing without any
    shuffle or single-task numbering; ids need not be contiguous.
    """
    base = F.lit(after) if isinstance(after, int) else after
    return batch.withColumn("id", base + F.monotonically_increasing_id() + F.lit(1))


class ResultTable:
    """The stored result table, with the three ways a run's rows can land in it."""

    def __init__(self, table: VersionedTable):
        self.table = table

    @classmethod
    def at(cls, spark, root: str) -> ResultTable:
        # Partitioned by the period's calendar year, so an upsert rewrites
        # only the years its batch covers.
        return cls(VersionedTable(spark, root, RESULTS, partition_by=lambda: F.year("date")))

    def read(self) -> DataFrame:
        return self.table.read().select(*RESULT_COLUMNS)

    def _max_id(self) -> int:
        if not self.table.exists():
            return 0
        got = self.read().agg(F.max("id")).first()[0]
        return int(got or 0)

    def _stamp(self, batch: DataFrame) -> DataFrame:
        # The ids are fixed by writing them: a recomputed batch can never
        # change the ids that were committed.
        return with_new_ids(batch.select(*RESULT_VALUE_COLUMNS), self._max_id()).select(*RESULT_COLUMNS)

    def append(self, batch: DataFrame, run_id: str | None = None) -> int:
        """Add the batch; earlier rows stay.  A rerun adds the history again.

        With a ``run_id`` the same run is appended at most once, so a resumed
        refresh cannot duplicate its rows.
        """
        if run_id is not None and self.table.has_run(run_id):
            return self.table.current_version()[0]
        return self.table.append(self._stamp(batch), name=run_id)

    def overwrite(self, batch: DataFrame) -> int:
        """Replace the content with the batch in one commit."""
        return self.table.replace(self._stamp(batch))

    def upsert(self, batch: DataFrame) -> int:
        """Replace every (company, date) present in the batch; other rows keep their ids.

        Removal and insert are one commit.  The anti join runs against the
        batch's distinct keys, so repeated keys never skew it.
        """
        stamped = self._stamp(batch)

        def combine(old: DataFrame, new: DataFrame) -> DataFrame:
            keys = new.select("company_symbol", "date").distinct()
            kept = old.select(*RESULT_COLUMNS).join(keys, ["company_symbol", "date"], "left_anti")
            return kept.select(*RESULT_COLUMNS).unionByName(new.select(*RESULT_COLUMNS))

        return self.table.rewrite_partitions(stamped, combine)
