"""Storage layout for published allocations, with one directory per project and estimate year.

::

    <out_dir>/project=<name>/year=<year>/allocation/          Parquet
                                         export/              CSV
                                         worklists/<name>/    CSV, for analysts to fill in
                                         reports/<name>/      Parquet

Projects allocated together by one plan form a ``ProjectGroup``. They use the same layout and are versioned
independently. Only shared data, such as staged inputs, is stored in ``<out_dir>/series=<name>/year=<year>/``.

When the number of projects scales with the data, per-project directories would cost far more than the allocation
itself. Such a group is published as a single *pool*, which ``Publication`` reads transparently::

    <out_dir>/pools/year=<year>/<version>/projects/           names of the projects that the pool replaces
                                          allocation/, worklists/<name>/, reports/<name>/
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import attrgetter, methodcaller
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonetally.runtime import make_file
from zonetally.sources.outputs import (
    Output,
    list_committed_versions,
    read_versions,
    parse_version_number,
    write_all,
    write_partitioned_outputs,
)

_MAX_DIR_NAME_LENGTH = 200
# A per-project version path ends with this separator and the number of the latest preceding pool, if one exists.
_POOL_VERSION_SEPARATOR = "-after"


def get_project_dir(out_dir: str, project: str) -> str:
    """Return a project's directory. The name is escaped or hashed, so any string gives a path inside ``out_dir``."""
    dir_name = quote(project, safe="")
    if len(dir_name) > _MAX_DIR_NAME_LENGTH:
        dir_name = hashlib.sha256(project.encode()).hexdigest()
    return f"{out_dir}/project={dir_name}"


def get_report_output(spark: SparkSession, folder: str, name: str) -> Output:
    """Return the output for a report that accompanies a job's result."""
    return Output(spark, f"{folder}/reports/{name}")


@dataclass(frozen=True, kw_only=True)
class ProjectOutput(Output):
    """One ``table`` of a project, with versions from its own directory and any ``pools`` that include the project."""

    pools: Output
    project: str
    table: str

    def versions(self) -> list[str]:
        return list(self._newest_first())[::-1]

    def current_version(self) -> str | None:
        return next(self._newest_first(), None)

    def next_version(self) -> str:
        version = Output(self.spark, self.folder).next_version()
        pool = self.pools.current_version()
        return (
            f"{version}{_POOL_VERSION_SEPARATOR}{parse_version_number(pool)}"
            if pool
            else version
        )

    def is_pooled(self, version: str) -> bool:
        """Return whether a version belongs to a pool shared with other projects."""
        return (
            not version.rpartition(f"/{self.table}/")[0]
            .rpartition("/")[2]
            .startswith("year=")
        )

    def read_version(self, version: str, schema: StructType | str | None) -> DataFrame:
        output = Output(self.spark, self.folder, self.file_format)
        if self.is_pooled(version):
            return _read_project_rows([self.project], output, version, schema)
        return output.read_version(version, schema)

    def _newest_first(self) -> Iterator[str]:
        project_versions = list_committed_versions(self.spark, self.folder)
        for pool in reversed(self.pools.versions()):
            while project_versions and _parse_preceding_pool_version(
                project_versions[-1]
            ) >= parse_version_number(pool):
                yield project_versions.pop()
            pooled_versions = list_committed_versions(
                self.spark, f"{pool}/{self.table}"
            )
            if (
                pooled_versions
                and not _read_pool_projects(self.spark, pool)
                .filter(F.col("project") == self.project)
                .isEmpty()
            ):
                yield from pooled_versions
        yield from reversed(project_versions)


@dataclass(frozen=True)
class Publication:
    """All published outputs for one project and year."""

    spark: SparkSession
    out_dir: str
    project: str
    year: int

    @property
    def folder(self) -> str:
        return f"{get_project_dir(self.out_dir, self.project)}/year={self.year}"

    @property
    def allocation(self) -> ProjectOutput:
        return self._output("allocation")

    @property
    def export(self) -> Output:
        return Output(self.spark, f"{self.folder}/export", "csv")

    def worklist(self, prefix: str, kind: str) -> Output:
        """Return the output for a CSV worklist, named by geography and kind."""
        return self._output(f"worklists/{prefix}_{kind}", "csv")

    def report(self, name: str) -> Output:
        return self._output(f"reports/{name}")

    def stamped(self, df: DataFrame) -> DataFrame:
        """Prepend the ``project`` and ``est_year`` columns to match the published schema."""
        return df.select(
            F.lit(self.project).alias("project"),
            F.lit(self.year).alias("est_year"),
            "*",
        )

    def history(self, schema: StructType | str) -> DataFrame:
        """Return the union of all published allocation versions, with a 1-based ``version_no`` column."""
        version_dfs = (
            self.allocation.read_version(version, schema)
            for version in self.allocation.versions()
        )
        numbered_dfs = (
            df.select(F.lit(version_no).alias("version_no"), "*")
            for version_no, df in enumerate(version_dfs, 1)
        )
        return reduce(DataFrame.union, numbered_dfs)

    def export_csv(self) -> None:
        """Export the published allocation as CSV with a header, for use in spreadsheets."""
        self.export.write(self.allocation.read())

    def _output(self, table: str, file_format: str = "parquet") -> ProjectOutput:
        folder = f"{self.folder}/{table}"
        pools = _get_pools_output(self.spark, self.out_dir, self.year)
        return ProjectOutput(
            self.spark,
            folder,
            file_format,
            pools=pools,
            project=self.project,
            table=table,
        )


@dataclass(frozen=True)
class ProjectGroup:
    """A group of projects for one year, distinguished by the ``project`` column."""

    spark: SparkSession
    out_dir: str
    name: str
    year: int

    @property
    def folder(self) -> str:
        return f"{self.out_dir}/series={quote(self.name, safe='')}/year={self.year}"

    def publication(self, project: str) -> Publication:
        return Publication(self.spark, self.out_dir, project, self.year)

    def report(self, name: str) -> Output:
        """Return the output for a group-level report."""
        return get_report_output(self.spark, self.folder, name)

    def publish(
        self,
        projects: Iterable[str],
        df: DataFrame,
        worklists: Mapping[str, DataFrame],
        reports: Mapping[str, DataFrame],
    ) -> DataFrame:
        """Replace the allocations, worklists and reports of ``projects``, and return the stored allocations.

        A listed project with no rows becomes empty, and unlisted projects are unchanged. The number of Spark jobs
        is independent of the number of projects. The commit is atomic: either all outputs are replaced or none are.
        """
        publications = [self.publication(project) for project in projects]

        def get_outputs_by_project(
            get_output: Callable[[Publication], Output],
        ) -> dict[str, Output]:
            return {
                publication.project: get_output(publication)
                for publication in publications
            }

        tables = [
            *(
                (
                    worklist,
                    get_outputs_by_project(methodcaller("worklist", self.name, kind)),
                )
                for kind, worklist in worklists.items()
            ),
            *(
                (report, get_outputs_by_project(methodcaller("report", name)))
                for name, report in reports.items()
            ),
            (self._stamped(df), get_outputs_by_project(attrgetter("allocation"))),
        ]
        return read_versions(
            self.spark,
            write_partitioned_outputs(tables, "project", self.folder)[-1],
            df.schema,
        )

    def publish_pooled(
        self,
        projects: DataFrame,
        df: DataFrame,
        worklists: Mapping[str, DataFrame],
        reports: Mapping[str, DataFrame],
    ) -> DataFrame:
        """Like ``publish``, but write a single pool. ``projects`` can be any size and must cover every row's project.

        Projects share files, so there is no per-project work. Sorting lets single-project reads skip most other data.
        """
        pool = _get_pools_output(self.spark, self.out_dir, self.year).next_version()
        allocation = Output(self.spark, f"{pool}/allocation")
        tables = {
            allocation: self._stamped(df),
            Output(self.spark, f"{pool}/projects"): projects.select("project"),
        }
        for kind, worklist in worklists.items():
            tables[
                Output(self.spark, f"{pool}/worklists/{self.name}_{kind}", "csv")
            ] = worklist
        for name, report in reports.items():
            tables[get_report_output(self.spark, pool, name)] = report
        write_all(
            {output: _rebalance_by_project(table) for output, table in tables.items()}
        )
        make_file(self.spark, f"{pool}/_SUCCESS")
        return allocation.read(df.schema)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "project", f"{self.year:d} AS est_year", "* EXCEPT (project)"
        )


def read_published(
    spark: SparkSession,
    publications: Iterable[Publication],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read published allocations in one scan, plus one per pool. Pass a ``schema`` if their geographies differ."""
    project_versions = []
    pooled_projects = defaultdict(list)
    for output in (publication.allocation for publication in publications):
        if (version := output.current_version()) and output.is_pooled(version):
            pooled_projects[version].append(output.project)
        elif version:
            project_versions.append(version)
    scans = [
        _read_project_rows(projects, Output(spark, version), version, schema)
        for version, projects in pooled_projects.items()
    ]
    if project_versions or not scans:
        scans.insert(
            0,
            (
                spark.read.parquet(*project_versions)
                if schema is None
                else read_versions(spark, project_versions, schema)
            ),
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)


def read_all_projects(
    spark: SparkSession, out_dir: str, year: int, schema: StructType | str
) -> DataFrame:
    """Read the current allocation of every project in ``out_dir`` for a year, regardless of which run published it."""
    versions = list_committed_versions(
        spark, f"{out_dir}/project=*/year={year:d}/allocation"
    )
    project_versions = list(
        {version.rpartition("/")[0]: version for version in versions}.values()
    )
    if not (pools := _get_pools_output(spark, out_dir, year).versions()):
        return read_versions(spark, project_versions, schema)
    read_schema = _ensure_project_field(schema)
    allocations = read_versions(spark, [], read_schema)
    for pool in [*pools, None]:
        earlier_versions = [
            version
            for version in project_versions
            if pool is None
            or _parse_preceding_pool_version(version) < parse_version_number(pool)
        ]
        project_versions = sorted(set(project_versions) - set(earlier_versions))
        is_replaced = F.sha2("project", 256).isin(
            [
                name_hash
                for version in earlier_versions
                for name_hash in _get_candidate_name_hashes(version)
            ]
        )
        allocations = allocations.filter(~is_replaced).union(
            read_versions(spark, earlier_versions, read_schema)
        )
        if pool:
            unchanged = allocations.join(
                _read_pool_projects(spark, pool), "project", "left_anti"
            )
            allocations = (
                Output(spark, f"{pool}/allocation")
                .read(read_schema)
                .unionByName(unchanged)
            )
    return allocations.select(_struct(schema).names)


def _get_pools_output(spark: SparkSession, out_dir: str, year: int) -> Output:
    return Output(spark, f"{out_dir}/pools/year={year}")


def _read_pool_projects(spark: SparkSession, pool: str) -> DataFrame:
    return Output(spark, f"{pool}/projects").read("project string")


def _parse_preceding_pool_version(version: str) -> int:
    return int(version.rpartition("/")[2].partition(_POOL_VERSION_SEPARATOR)[2] or 0)


def _get_candidate_name_hashes(allocation_version: str) -> tuple[str, str]:
    """Return both candidates for the SHA-256 of a project's name, since long names are already hashed in the path."""
    dir_name = allocation_version.rpartition("/project=")[2].partition("/")[0]
    return dir_name, hashlib.sha256(unquote(dir_name).encode()).hexdigest()


def _rebalance_by_project(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "project").sortWithinPartitions("project")


def _read_project_rows(
    projects: Sequence[str],
    output: Output,
    version: str,
    schema: StructType | str | None,
) -> DataFrame:
    df = output.read_version(version, schema and _ensure_project_field(schema)).filter(
        F.col("project").isin(list(projects))
    )
    return df.select(_struct(schema).names) if schema else df


def _ensure_project_field(schema: StructType | str) -> StructType:
    fields = _struct(schema)
    return (
        fields
        if "project" in fields.names
        else StructType([*_struct("project string"), *fields])
    )


def _struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
