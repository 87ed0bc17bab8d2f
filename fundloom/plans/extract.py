"""The extract stage: read named datasets, join and transform them, and stage the result as delimited text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame

from fundloom import storage
from fundloom.functions.names import column, quoted
from fundloom.operators.columns import (
    Constant,
    drop_empty_rows,
    insert_constants,
    select_and_rename,
    nan_to_null,
    rename_by_position,
)
from fundloom.operators.joins import KeyPairs, join_datasets
from fundloom.plans.exchange import RunContext
from fundloom.plans.sources import Source, run_query_with_tables
from fundloom.session import intermediate_scope
from fundloom.sinks.delimited import (
    CSV,
    TIMESTAMP_FORMAT,
    SERIALIZED_FLOAT_PATTERN,
    Dialect,
    write_delimited,
)
from fundloom.sources.delimited import Layout


class Step(Protocol):
    name: str

    def apply(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        """Return the DataFrame that creates or replaces the dataset `name`."""


@dataclass(frozen=True)
class Join:
    """Join the datasets `left` and `right` into the dataset `name`. The join is null-safe by default.

    Columns present on both sides are renamed to `<column>.<dataset>`. If `columns` is set, those columns are selected
    with the suffix stripped, and rows in which they are all null are dropped. `index` columns are also selected, but
    are excluded from the null check.
    """

    name: str
    left: str
    right: str
    on: KeyPairs
    how: str = "inner"
    columns: Sequence[str] = ()
    index: Sequence[str] = ()
    match_nulls: bool = True

    def apply(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        suffixes = (f".{self.left}", f".{self.right}")
        left_df = datasets[self.left]
        right_df = datasets[self.right]
        joined_df = join_datasets(
            left_df,
            right_df,
            self.on,
            self.how,
            match_nulls=self.match_nulls,
            suffixes=suffixes,
        )
        if not self.columns:
            return joined_df
        selected_cols = [*self.index, *self.columns]
        output_names = [
            name.rpartition(".")[0] if name.endswith(suffixes) else name
            for name in selected_cols
        ]
        return (
            drop_empty_rows(joined_df, self.columns)
            .select(*map(quoted, selected_cols))
            .toDF(*output_names)
        )


@dataclass(frozen=True)
class Rename:
    """Rename all columns of the dataset `name` by position."""

    name: str
    columns: Sequence[str]

    def apply(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        return rename_by_position(datasets[self.name], self.columns)


@dataclass(frozen=True)
class Select:
    """Select and rename columns of the dataset `name`. `columns` maps input names to output names."""

    name: str
    columns: Mapping[str, str]

    def apply(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        return select_and_rename(datasets[self.name], self.columns)


@dataclass(frozen=True)
class Query:
    """Define the dataset `name` with a Spark SQL query over the previously defined datasets."""

    name: str
    sql: str

    def apply(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        return run_query_with_tables(
            next(iter(datasets.values())).sparkSession, self.sql, datasets
        )


@dataclass(frozen=True)
class Extract:
    """Named sources and the transformation steps applied to them.

    The result is the output of the last step, or the first source if there are no steps.
    """

    sources: Mapping[str, Source]
    steps: Sequence[Step] = ()
    constants: Sequence[Constant] = ()
    dialect: Dialect = CSV

    def rows(self, run: RunContext) -> DataFrame:
        """Build the result as a single lazy plan, so predicate pushdown and column pruning apply to every source."""
        datasets = {name: source.read(run) for name, source in self.sources.items()}
        result_df = next(iter(datasets.values()))
        for step in self.steps:
            result_df = datasets[step.name] = step.apply(datasets)
        # Databases store wall-clock timestamps, which Spark reads as instants in the session time zone.
        ntz_casts = {
            name: column(name).cast("timestamp_ntz")
            for name, dtype in result_df.dtypes
            if dtype == "timestamp"
        }
        return insert_constants(
            nan_to_null(result_df.withColumns(ntz_casts)), self.constants
        )

    def staged_layout(self, layout: Layout) -> Layout:
        """Return `layout` adapted to the dialect of this extract's staged output."""
        fields = [
            (
                replace(field, pattern=field.pattern or SERIALIZED_FLOAT_PATTERN)
                if field.type in ("float", "largefloat")
                else field
            )
            for field in layout.fields
        ]
        return replace(
            layout,
            fields=fields,
            separator=self.dialect.separator,
            header_lines=1 if self.dialect.header else 0,
            quoted=True,
            multiline=True,
            date_formats=(TIMESTAMP_FORMAT, *layout.date_formats),
        )


def stage_extract(extract: Extract, run: RunContext) -> str:
    """Stage the extract as `<app>/input/<job>_<run time>.csv` and return the output path.

    The output is published atomically. If this run's output is already staged or archived, its path is returned
    without rerunning the extract.
    """
    file_name = f"{run.job}_{run.stamp}.csv"
    staged_path = f"{run.exchange.input_folder(run.app)}/{file_name}"
    for candidate_path in (staged_path, f"{run.archive_folder}/{file_name}"):
        if storage.exists(run.spark, candidate_path):
            return candidate_path
    with run.exchange.run_log.run(
        run.spark, run.job, "extract", run.trigger
    ), intermediate_scope(run.spark):
        df = extract.rows(run)
        storage.publish_once(
            run.spark,
            staged_path,
            lambda temp_path: write_delimited(df, temp_path, extract.dialect),
        )
    return staged_path
