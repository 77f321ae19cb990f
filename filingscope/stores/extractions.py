"""Current extracted values per filing and variable, updated incrementally as the catalog and corpus change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from filingscope.operators.resolve import EDITION
from filingscope.operators.retrieval import FILING_VARIABLE_KEY
from filingscope.sources.files import materialize
from filingscope.stores.batches import UpsertTable
from filingscope.stores.model_output import TERMINAL_STATUSES

_KEY_COLUMNS = ["filing_id", EDITION, "variable"]


class ExtractionTable:
    """Versioned table of extracted values. Each revision writes only the rows it inserts, updates or deletes."""

    _SCHEMA = (
        f"filing_id bigint, {EDITION} bigint, variable string, call string, action string, "
        "replaced array<string>, values array<string>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self._SCHEMA, _KEY_COLUMNS)

    def revise(
        self, replies: DataFrame, variables: list[str], revision: int | None = None
    ) -> int:
        """Upsert completed replies with a new call key, and delete the values of variables not in ``variables``."""
        revision = revision or self._table.last_batch() + 1
        existing = self.read().select(
            *_KEY_COLUMNS,
            col("call").alias("held_call"),
            col("values").alias("replaced"),
        )
        incoming = (
            replies.filter(col("status").isin(*TERMINAL_STATUSES))
            .select(*_KEY_COLUMNS, "call", "values")
            .distinct()
        )
        action = (
            when(~col("variable").isin(variables), "dropped")
            .when(isnull("held_call"), "added")
            .when(col("call") != col("held_call"), "redone")
        )
        changes = materialize(
            incoming.join(existing, _KEY_COLUMNS, "full")
            .withColumn("action", action)
            .dropna(subset=["action"])
        )
        if not changes.isEmpty():
            if revision <= self._table.last_batch():
                raise ValueError(
                    f"revision {revision} is already taken by other changes"
                )
            self._table.write(changes, revision)
        return revision

    def read(self) -> DataFrame:
        """Return the current ``values``, the ``revision`` that wrote them, its ``action`` and what it ``replaced``."""
        return (
            self._table.read()
            .filter(col("action") != "dropped")
            .withColumnRenamed("batch", "revision")
        )

    def effects_of(self, revision: int) -> DataFrame:
        """Return the current rows relative to the latest revision, marking rows it did not write as ``kept``."""
        is_older = col("revision") < revision
        return self.read().withColumns(
            {
                "action": when(is_older, "kept").otherwise(col("action")),
                "replaced": when(is_older, col("values")).otherwise(col("replaced")),
            }
        )


class CurrentExtractions:
    """Stores exactly the extractions requested by the last run, each with its source ``edition`` and ``recipe``.

    A run writes only the rows it inserts, updates or deletes, in a single commit.
    """

    _SCHEMA = (
        f"filing_id bigint, variable string, {EDITION} bigint, recipe string, call string, asked_in int, "
        "status string, values array<string>, quote string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self._SCHEMA, FILING_VARIABLE_KEY)

    def next_run(self) -> int:
        return self._table.last_batch() + 1

    def outdated(self, requested: DataFrame) -> DataFrame:
        """Return the requested ``filing_id, variable, edition, recipe`` rows that have no completed extraction.

        Stored rows that are no longer requested are also returned, with a null recipe.
        """
        lineage = struct(EDITION, "recipe")
        existing = self.read().select(
            *FILING_VARIABLE_KEY,
            when(col("status").isin(*TERMINAL_STATUSES), lineage).alias("held"),
        )
        return materialize(
            requested.join(existing, FILING_VARIABLE_KEY, "full")
            .filter(~lineage.eqNullSafe(col("held")))
            .drop("held")
        )

    def replace(
        self, outdated: DataFrame, replies: DataFrame | None, run_id: int
    ) -> None:
        self._table.write(
            (
                outdated
                if replies is None
                else outdated.join(replies, FILING_VARIABLE_KEY, "left")
            ),
            run_id,
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(isnotnull("recipe")).drop("batch")
