"""Idempotent entry point that refreshes all sources.

Each job stores the checksums of its inputs when it publishes. A run compares them with the current
input tables, so the same call handles both the daily refresh and recovery from an interrupted run.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from macropanel.parallel import run_concurrently
from macropanel.plans.catalogs.countries import country_dimension
from macropanel.plans.catalogs.topics import indicator_topics
from macropanel.plans.commodities.index_files import commodity_index_panel
from macropanel.plans.commodities.price_boards import commodity_price_panel
from macropanel.plans.cubes.pmi import pmi_export_table, pmi_series
from macropanel.plans.cubes.slices import cube_indicators
from macropanel.plans.indicators.code_lists import short_term_catalog
from macropanel.plans.indicators.panels import (
    SHORT_TERM_FILES,
    leading_indicator_panel,
    short_term_panel,
    short_term_table_name,
)
from macropanel.plans.monitor.facts import economic_monitor
from macropanel.plans.prices.history import price_history_update
from macropanel.plans.prices.markets import market_close_panel
from macropanel.plans.series.catalog import series_catalog_refresh
from macropanel.plans.series.observations import (
    series_observations_refresh,
    series_panel,
)
from macropanel.sources.fingerprints import file_checksum, row_checksum
from macropanel.sources.tables import read_table
from macropanel.storage.scratch import temporary_stages
from macropanel.storage.store import Store
from macropanel.storage.versions import TableVersion, VersionedTable

_log = logging.getLogger(__name__)

SOURCE_JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "series_observations_refresh": series_observations_refresh,
    "series_panel": partial(series_panel, refresh=False),
    "price_history_update": price_history_update,
    "market_close_panel": partial(market_close_panel, refresh=False),
    "leading_indicator_panel": leading_indicator_panel,
    "short_term_panel": short_term_panel,
    "economic_monitor": economic_monitor,
    "commodity_index_panel": commodity_index_panel,
    "commodity_price_panel": commodity_price_panel,
    "series_catalog_refresh": series_catalog_refresh,
    "short_term_catalog": short_term_catalog,
    "cube_indicators": cube_indicators,
    "pmi_series": pmi_series,
    "country_dimension": country_dimension,
    "indicator_topics": indicator_topics,
}

# Maps a job to the upstream job whose output table it reads.
UPSTREAM = {
    "series_panel": "series_observations_refresh",
    "market_close_panel": "price_history_update",
}

_SERIES_INPUTS = ["series_fetches", "series_sheets"]
_PRICE_INPUTS = ["price_pages", "instruments", "price_history"]
_PANEL_INPUTS = ["indicator_facts", "country_master", "subject_labels"]

# The input tables that each job's result depends on.
JOB_INPUTS = {
    "series_observations_refresh": _SERIES_INPUTS,
    "series_panel": _SERIES_INPUTS,
    "price_history_update": _PRICE_INPUTS,
    "market_close_panel": _PRICE_INPUTS,
    "leading_indicator_panel": _PANEL_INPUTS,
    "short_term_panel": _PANEL_INPUTS,
    "economic_monitor": ["workbooks", "workbook_settings"],
    "commodity_index_panel": ["csv_files"],
    "commodity_price_panel": ["workbooks"],
    "series_catalog_refresh": _SERIES_INPUTS,
    "short_term_catalog": ["indicator_facts"],
    "cube_indicators": ["cube_observations", "country_master", "subject_labels"],
    "pmi_series": ["cube_observations", "country_master"],
    "country_dimension": ["csv_files"],
    "indicator_topics": ["csv_files"],
}

# Long-format output tables, for jobs whose table name differs from the job name.
RESULT_TABLES = {
    "series_observations_refresh": ["series_observations"],
    "series_panel": ["series_panel_cells"],
    "price_history_update": ["price_history"],
    "leading_indicator_panel": ["leading_panel_cells"],
    "short_term_panel": [
        f"{short_term_table_name(file)}_cells" for file in SHORT_TERM_FILES
    ],
    "commodity_price_panel": ["commodity_price_panel_cells"],
    "series_catalog_refresh": ["series_catalog"],
}

# Read options matching those the jobs use for these tables.
_READ_OPTIONS = {
    "price_history": {"missing_ok": True},
    "series_sheets": {"added_columns": True},
}

PUBLISHED = "published"
UNCHANGED = "unchanged"
FAILED = "failed"
BLOCKED = "blocked"

_REPORT_SCHEMA = pa.schema(
    {
        "run_no": pa.int32(),
        "job": pa.string(),
        "status": pa.string(),
        "result_run": pa.int32(),
        "row_count": pa.int64(),
        "error": pa.string(),
    }
)


class RefreshError(RuntimeError):
    """Raised when some refresh jobs failed or were blocked. All other jobs are up to date."""


def refresh_all_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[str] = tuple(SOURCE_JOBS),
    force: bool = False,
) -> DataFrame:
    """Run the source jobs whose inputs have changed and return the published row count per job.

    A failure blocks only downstream jobs and is raised after all other jobs finish. Set ``force``
    to rerun jobs with unchanged inputs, for example after a code change.
    """
    store = Store(spark, output_dir)
    report = refresh_sources(store, input_dir, jobs, force)
    if incomplete_jobs := [
        job for (job,) in report.filter("error IS NOT NULL").select("job").collect()
    ]:
        raise RefreshError(
            f"{', '.join(incomplete_jobs)} left undone; see {store.path('refresh_report')}"
        )
    return report.select("job", "row_count")


def refresh_sources(
    store: Store,
    input_dir: str,
    jobs: Sequence[str] = tuple(SOURCE_JOBS),
    force: bool = False,
) -> DataFrame:
    """Run a refresh and publish its report: ``(run_no, job, status, result_run, row_count, error)``.

    A job is ``failed`` if it raises or an input is unreadable, and ``blocked`` if its upstream job
    did not finish. It is skipped as ``unchanged`` if its inputs contain the same rows as when it
    last published, regardless of file layout. Any status but ``published`` keeps the previous output.
    ``result_run`` and ``row_count`` describe the current output and are null if there is none.
    """
    if not jobs or set(jobs) - set(SOURCE_JOBS):
        raise ValueError(
            f"jobs must be some of {', '.join(SOURCE_JOBS)}; got {list(jobs)}"
        )
    run = _RefreshRun(store, input_dir, list(dict.fromkeys(jobs)), force)
    root_jobs = [job for job in run.jobs if UPSTREAM.get(job) not in run.jobs]
    run_concurrently(*(partial(run.refresh, job) for job in root_jobs))
    report_rows = pa.Table.from_pylist(
        run_concurrently(*(partial(run.report, job) for job in run.jobs)),
        _REPORT_SCHEMA,
    )
    return store.publish(
        "refresh_report", store.spark.createDataFrame(report_rows).coalesce(1)
    )


class _RefreshRun:
    """A single refresh run. State is persisted under ``refresh/`` in the output directory."""

    def __init__(self, store: Store, input_dir: str, jobs: list[str], force: bool):
        self.store = store
        self.input_dir = input_dir
        self.jobs = jobs
        self.force = force
        run_counter = store.table("refresh/runs")
        self.number = run_counter.note("number", 0) + 1
        _commit_notes(run_counter, number=self.number)
        input_names = sorted({name for job in jobs for name in JOB_INPUTS[job]})
        self.inputs = dict(
            zip(
                input_names,
                run_concurrently(
                    *(partial(self._inspect, name) for name in input_names)
                ),
            )
        )

    def refresh(self, job: str) -> None:
        """Refresh a job, then its downstream jobs."""
        state_table = self._record(job)
        upstream = UPSTREAM.get(job)
        input_states = [self.inputs[name] for name in JOB_INPUTS[job]]
        input_fingerprint = [state.get("rows") for state in input_states]
        if upstream:
            input_fingerprint.append(self._record(upstream).note("result_run"))
        if errors := [state["error"] for state in input_states if "error" in state]:
            _commit_notes(state_table, status=FAILED, error="\n".join(errors))
        elif upstream in self.jobs and self._record(upstream).note("error"):
            _commit_notes(
                state_table, status=BLOCKED, error=f"{upstream} did not finish"
            )
        elif state_table.note("basis") == input_fingerprint and not self.force:
            _commit_notes(state_table, status=UNCHANGED, error=None)
        else:
            self._publish(job, input_fingerprint)
        for downstream in (
            candidate for candidate in self.jobs if UPSTREAM.get(candidate) == job
        ):
            self.refresh(downstream)

    def report(self, job: str) -> dict:
        row = {"run_no": self.number, "job": job} | self._record(job).current().notes
        if "result_run" in row:
            row["row_count"] = sum(table.read().count() for table in self._results(job))
        return row

    def _publish(self, job: str, input_fingerprint: list) -> None:
        state_table = self._record(job)
        # Clear the fingerprint first: until the job finishes, its tables may reflect old or new input.
        _commit_notes(state_table, status=FAILED, error="stopped", basis=None)
        try:
            with temporary_stages():
                SOURCE_JOBS[job](self.store.spark, self.input_dir, self.store.folder)
        except Exception as error:
            _log.exception("job %s failed", job)
            _commit_notes(state_table, error=_format_error(error))
        else:
            _commit_notes(
                state_table,
                status=PUBLISHED,
                error=None,
                basis=input_fingerprint,
                result_run=self.number,
            )

    def _inspect(self, table_name: str) -> dict:
        """Return a table's ``rows`` checksum or an ``error``. Unchanged tables are not reread."""
        spark = self.store.spark
        state_table = self.store.table(f"refresh/inputs/{table_name}")
        try:
            checksum = file_checksum(spark, self.input_dir, table_name)
            if checksum is None or state_table.note("files") != checksum:
                df = read_table(
                    spark,
                    self.input_dir,
                    table_name,
                    **_READ_OPTIONS.get(table_name, {}),
                )
                _commit_notes(state_table, files=checksum, rows=row_checksum(df))
        except Exception as error:
            _log.error("input %s is unreadable: %s", table_name, _format_error(error))
            return {"error": f"{table_name} is unreadable: {_format_error(error)}"}
        return {"rows": state_table.note("rows")}

    def _record(self, job: str) -> VersionedTable:
        return self.store.table(f"refresh/jobs/{job}")

    def _results(self, job: str) -> list[VersionedTable]:
        if job == "pmi_series":
            return [pmi_export_table(self.store)]
        return [self.store.table(name) for name in RESULT_TABLES.get(job, [job])]


def _commit_notes(state_table: VersionedTable, **notes: object) -> None:
    previous_version = state_table.current()
    state_table.commit(
        TableVersion(
            {}, {}, (previous_version.notes if previous_version else {}) | notes
        )
    )


def _format_error(error: Exception) -> str:
    """Return the exception type and message without the JVM stack trace."""
    return f"{type(error).__name__}: " + str(error).partition("\n\tat ")[0]
