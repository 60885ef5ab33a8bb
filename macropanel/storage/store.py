"""Publishing of tables and rejected records to a run's output folder."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.reshape import mean_by_label, panel_cells, pivot_cells
from macropanel.parallel import run_concurrently
from macropanel.storage.scratch import new_scratch_folder
from macropanel.storage.versions import TableVersion, VersionedTable


class Store:
    """A store with tables at ``<folder>/<name>`` and rejects at ``<folder>/rejects/<name>``.

    ``folder`` defaults to a new scratch folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_folder(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def rejects(self, name: str) -> VersionedTable:
        return self.table(f"rejects/{name}")

    def publish(
        self, name: str, rows: DataFrame, rejects: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite a table and, if given, its rejects. Return the published rows."""
        table = self.table(name)
        if rejects is None:
            return table.replace(rows)
        published_df, _ = run_concurrently(
            lambda: table.replace(rows), lambda: self.quarantine(name, rejects)
        )
        return published_df

    def publish_decoded(
        self,
        name: str,
        rows: DataFrame,
        columns: Sequence[str],
        reject_columns: Sequence[str],
        tolerated: Column | None = None,
    ) -> DataFrame:
        """Overwrite a table and its rejects in a single pass over ``rows``.

        Rows with a non-null ``problem`` are rejected; those that also match ``tolerated`` appear
        in both tables. Returns the published rows.
        """
        status = F.when(F.col("problem").isNull(), "accepted")
        if tolerated is not None:
            status = status.when(tolerated, "tolerated")
        table = self.table(name)
        all_columns = dict.fromkeys([*columns, *reject_columns])
        parts = table.draft_split(
            rows.select(*all_columns), status.otherwise("rejected")
        ).parts
        reject_parts = {
            part: f"../../{name}/{path}"
            for part, path in parts.items()
            if part != "accepted"
        }
        table_parts = {part: path for part, path in parts.items() if part != "rejected"}
        self.rejects(name).commit(
            TableVersion(
                reject_parts, rows.select(*reject_columns).schema.jsonValue(), {}
            )
        )
        table.commit(
            TableVersion(table_parts, rows.select(*columns).schema.jsonValue(), {})
        )
        return table.read()

    def publish_panel(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        label: str,
        weight: str | None = None,
        rejects: DataFrame | None = None,
        tags: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Publish the means of ``rows`` as ``<name>_cells``, then pivot them into a wide panel.

        Returns the stored panel in long format. The pivot fails if there are too many distinct
        labels, but the long table is already published by then. ``tags`` are literal columns
        placed after the keys; grouping by them would require a second shuffle.
        """
        tags = tags or {}
        tag_columns = (F.lit(value).alias(tag) for tag, value in tags.items())
        means_df = mean_by_label(rows, keys, label, weight).select(
            *keys, *tag_columns, label, "value"
        )
        cells = self.publish(f"{name}_cells", means_df)
        keys = [*keys, *tags]
        return panel_cells(
            self.publish(name, pivot_cells(cells, keys, label), rejects), keys, label
        )

    def publish_both_forms(
        self,
        name: str,
        cells: DataFrame,
        build_wide_panel: Callable[[], DataFrame],
        rejects: DataFrame | None = None,
    ) -> DataFrame:
        """Publish ``<name>_cells`` and an independently built wide panel, and return the panel.

        The long table is published even if there are too many distinct labels to pivot.
        """
        _, panel_df = run_concurrently(
            lambda: self.publish(f"{name}_cells", cells),
            lambda: self.publish(name, build_wide_panel(), rejects),
        )
        return panel_df

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a rejects table and return its stored rows."""
        return self.rejects(name).replace(rows)
