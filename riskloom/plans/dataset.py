"""Build the feature matrix from the source tables, with one wide row per applicant."""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom import __version__
from riskloom.features import (
    applicants,
    balances,
    catalogue,
    credits,
    cross_table,
    instalments,
    prior,
    recent_loans,
)
from riskloom.features.catalogue import MatrixColumn
from riskloom.features.history import HistoryBlock
from riskloom.features.options import FeatureOptions
from riskloom.operators import encoding
from riskloom.operators.columns import LABELLED, SPLIT, UNLABELLED, split_by_label
from riskloom.operators.joins import CategoryLookup
from riskloom.operators.packed import FEATURES, PackedTable, estimate_tasks_for_width
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.files import Location
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    OUTCOME_TABLES,
    REQUIRED_TABLES,
    TARGET,
)
from riskloom.sources.stored import BucketedTable, StoredTable, fingerprint

_log = logging.getLogger(__name__)


class BlockSource(NamedTuple):
    block: str
    tables: Sequence[str]
    define: Callable[[SourceCatalog, FeatureOptions], HistoryBlock]


HISTORY_BLOCKS = {
    "credit_history": BlockSource(
        catalogue.CREDIT_BLOCK, credits.TABLES, credits.block
    ),
    "prior_apps": BlockSource(
        catalogue.PRIOR_APPLICATION_BLOCK, prior.TABLES, prior.block
    ),
    "pos_balance": BlockSource(
        catalogue.LOAN_BALANCE_BLOCK, ["pos_balance"], balances.loan_block
    ),
    "inst_records": BlockSource(
        catalogue.INSTALMENT_BLOCK, ["inst_records"], instalments.block
    ),
    "cc_balance": BlockSource(
        catalogue.CARD_BLOCK, ["cc_balance"], balances.card_block
    ),
}
# This block is joined after the cross-table ratios are computed, so no ratios are derived from it.
_RECENT_LOAN_BLOCKS = {
    "recent_loans": BlockSource(
        catalogue.RECENT_LOAN_BLOCK, ["inst_records"], recent_loans.block
    )
}
# With thousands of numeric features, dictionary encoding doubles write time and saves little space. Zstandard saves more.
# Rows are hash-bucketed, so feature column statistics would not enable data skipping and would only bloat the footers.
_WIDE_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    f"parquet.column.statistics.enabled#{APPLICANT_ID}": "true",
}
# A block's array columns benefit more from a higher compression level than the matrix columns do.
_BLOCK_PARQUET_OPTIONS = {
    **_WIDE_PARQUET_OPTIONS,
    "parquet.compression.codec.zstd.level": "9",
}
_MATRIX_PARQUET_OPTIONS = {
    **_WIDE_PARQUET_OPTIONS,
    "parquet.compression.codec.zstd.level": "5",
}
# Number of matrix features, excluding indicators and category shares, which are only known once the blocks are built.
_FIXED_WIDTH = 3555


@dataclass(frozen=True)
class Dataset:
    """The persisted feature matrix.

    Attributes:
        table: The id, `target`, float features and `split` of every applicant, read back from storage.
        columns: The metadata of each feature.
        unpruned: The same applicants in packed form, before the drop list is applied. Lazily joined from stored blocks.
        dropped: Maps each distinct drop list entry to the features it removed. Ignored entries map to an empty list.
        version: A fingerprint of the content.
    """

    table: DataFrame
    columns: list[MatrixColumn]
    unpruned: PackedTable
    dropped: dict[str, list[str]]
    version: str

    @property
    def labelled(self) -> DataFrame:
        """The applicants with a target."""
        return self.table.where(col(SPLIT) == LABELLED).drop(SPLIT)

    @property
    def unlabelled(self) -> DataFrame:
        """The applicants without a target, with the same schema as `labelled`."""
        return self.table.where(col(SPLIT) == UNLABELLED).drop(SPLIT)

    @property
    def packed(self) -> PackedTable:
        """All applicants, in the packed format used for training."""
        return self.unpruned.select(column.name for column in self.columns)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the applicant id, `split` and the given columns for all applicants."""
        return self.table.select(APPLICANT_ID, SPLIT, *columns)


def build_dataset(
    sources: SourceCatalog,
    output: str,
    drop_list: Iterable[str] = (),
    row_limit: int | None = None,
    options: FeatureOptions = FeatureOptions(),
) -> Dataset:
    """Write the feature blocks to `<output>/blocks`, then join them and write both splits to `<output>/matrix` at once.

    Each table is tagged with a fingerprint of its inputs. A rerun after an interruption or a source change
    rebuilds only the tables that are missing or stale.

    Args:
        drop_list: Features to exclude, by name or known alias. They are removed last, because a dropped feature may
            be an input to a retained ratio. Entries that match no feature are logged.
        row_limit: For a trial run, use only this many rows of each application table. Encodings of the history
            tables are still fitted on all their rows.
    """
    spark = sources.spark
    tables = REQUIRED_TABLES + OUTCOME_TABLES
    source_versions = dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(sources.refresh, table) for table in tables]
            ),
        )
    )
    applicants_df = applicants.load_clean_applicants(sources, row_limit=row_limit)
    if row_limit is not None:
        applicants_df = checkpoint(applicants_df)
    # Each block has one bucket per task, so the blocks can be joined repeatedly without a shuffle.
    num_tasks = estimate_tasks_for_width(applicants_df, _FIXED_WIDTH)
    steps = _plan_block_steps(
        sources, applicants_df, source_versions, row_limit, options
    )
    applicant_block, *history_blocks, recent_block = run_concurrently(
        spark, [partial(step.run, spark, output, num_tasks) for step in steps]
    )

    columns = [
        column
        for block in (applicant_block, *history_blocks)
        for column in block.columns
    ]
    ratios = cross_table.matrix_ratios(
        column.name for column in columns if column.value is None
    )
    columns += [
        *(
            MatrixColumn(ratio.name, catalogue.CROSS_TABLE_BLOCK, ratio.numerator)
            for ratio in ratios
        ),
        *recent_block.columns,
    ]
    joined = applicant_block.table.attach(
        APPLICANT_ID, [block.table for block in history_blocks], num_tasks
    )
    unpruned = (
        joined.with_ratios(ratios, options.on_zero)
        .attach(APPLICANT_ID, [recent_block.table], num_tasks)
        .narrow()
    )

    dropped = catalogue.resolve_drop_list(drop_list, columns)
    if unmatched_entries := [entry for entry, names in dropped.items() if not names]:
        _log.warning(
            "Ignored %d drop list entries that name no feature: %s",
            len(unmatched_entries),
            unmatched_entries,
        )
    dropped_names = set().union(*dropped.values())
    retained_columns = [
        column for column in columns if column.name not in dropped_names
    ]

    def build_matrix() -> DataFrame:
        packed = unpruned.select(column.name for column in retained_columns)
        packed_with_split = PackedTable(
            packed.frame.withColumn(SPLIT, split_by_label(TARGET)), packed.names
        )
        # The partitioned write needs rows sorted by split, and sorting is much cheaper before unpacking.
        return packed_with_split.sorted_by_gaps(SPLIT).unpack()

    version = fingerprint([step.version for step in steps], sorted(dropped_names))
    table = StoredTable(
        spark, f"{output}/matrix", partition_by=SPLIT, **_MATRIX_PARQUET_OPTIONS
    )
    return Dataset(
        table.reuse_or_build(version, build_matrix),
        retained_columns,
        unpruned,
        dropped,
        version,
    )


class _StoredBlock(NamedTuple):
    table: PackedTable
    columns: list[MatrixColumn]


class _BlockBuildStep(NamedTuple):
    name: str
    version: str
    build: Callable[[int], _StoredBlock]

    def run(self, spark: SparkSession, output: str, num_buckets: int) -> _StoredBlock:
        """Load the stored block, building it first if needed. Feature descriptions are kept in the schema metadata."""

        def build_with_metadata() -> DataFrame:
            table, columns = self.build(num_buckets)
            # The matrix stores floats, so extra precision is only needed for the operands of later ratios.
            table = table.rounded(other_than=cross_table.operands(table.names))
            return table.frame.withMetadata(FEATURES, {"columns": json.dumps(columns)})

        table = BucketedTable(
            spark,
            f"{output}/blocks/{self.name}",
            APPLICANT_ID,
            num_buckets,
            **_BLOCK_PARQUET_OPTIONS,
        )
        stored_df = table.reuse_or_build(self.version, build_with_metadata)
        columns = [
            MatrixColumn(*fields)
            for fields in json.loads(stored_df.schema[FEATURES].metadata["columns"])
        ]
        return _StoredBlock(
            PackedTable(
                stored_df.withMetadata(FEATURES, {}),
                [column.name for column in columns],
            ),
            columns,
        )


def _plan_block_steps(
    sources: SourceCatalog,
    applicants_df: DataFrame,
    source_versions: Mapping[str, object],
    row_limit: int | None,
    options: FeatureOptions,
) -> list[_BlockBuildStep]:
    """Return the build steps for the applicant block, the five history blocks and the recent-loan block."""

    def build_applicant_block(num_buckets: int) -> _StoredBlock:
        encoders = applicants.ApplicantEncoders.fit(applicants_df)
        block, columns = encoders.described_block(
            applicants_df, options, tasks=num_buckets
        )
        packed = PackedTable.pack(block, (APPLICANT_ID, TARGET)).select(
            column.name for column in columns
        )
        return _StoredBlock(
            PackedTable(
                packed.frame.repartition(num_buckets, APPLICANT_ID), packed.names
            ),
            columns,
        )

    def build_history_block(source: BlockSource, num_buckets: int) -> _StoredBlock:
        block = source.define(sources, options)
        filtered_block = (
            block if row_limit is None else block.restricted_to(applicants_df)
        )
        return _StoredBlock(
            filtered_block.packed(buckets=num_buckets), block.columns(source.block)
        )

    def create_step(
        name: str, tables: Sequence[str], build: Callable[[int], _StoredBlock]
    ) -> _BlockBuildStep:
        input_tables = [*tables, *(() if row_limit is None else APPLICATION_TABLES)]
        return _BlockBuildStep(
            name,
            fingerprint(
                __version__,
                row_limit,
                options,
                [source_versions[table] for table in input_tables],
            ),
            build,
        )

    block_sources = HISTORY_BLOCKS | _RECENT_LOAN_BLOCKS
    return [
        create_step("application", APPLICATION_TABLES, build_applicant_block),
        *(
            create_step(name, source.tables, partial(build_history_block, source))
            for name, source in block_sources.items()
        ),
    ]


def build_cross_table_block(sources: SourceCatalog) -> DataFrame:
    """Build only the cross-table ratios, computing just the features they need from the other blocks."""

    def build_applicant_inputs() -> PackedTable:
        applicants_df = applicants.load_clean_applicants(sources)
        medians = encoding.fit_medians(
            applicants_df, applicants.SEGMENT_COLUMNS, applicants.MEDIAN_MEASURES
        )
        lookup = CategoryLookup(encoding.to_lookup_format(medians))
        return cross_table.own_values(
            lookup.attach(applicants_df, applicants.SEGMENT_MEDIANS, APPLICANT_ID)
        )

    def build_history_inputs(table: str) -> PackedTable:
        block = HISTORY_BLOCKS[table].define(
            sources, FeatureOptions(category_shares=False)
        )
        return block.packed(cross_table.in_a_family)

    jobs = [
        build_applicant_inputs,
        *(
            partial(build_history_inputs, table)
            for table in ("credit_history", "prior_apps", "cc_balance")
        ),
    ]
    applicant_inputs, *history_inputs = run_concurrently(sources.spark, jobs)
    joined = applicant_inputs.attach(
        APPLICANT_ID, [*cross_table.trend_inputs(sources), *history_inputs]
    )
    return joined.ratios(cross_table.matrix_ratios(joined.names)).unpack()


def write_drop_list(spark: SparkSession, path: str, names: Iterable[str]) -> None:
    """Write matrix column names to a new text file, one per line. Names with line breaks are JSON-encoded."""
    lines = (
        name if name.isprintable() and not name.startswith('"') else json.dumps(name)
        for name in names
    )
    Location(spark, path).write_text("".join(f"{line}\n" for line in lines))


def read_drop_list(spark: SparkSession, path: str) -> list[str]:
    lines = Location(spark, path).read_text().splitlines()
    return [
        json.loads(line) if line.startswith('"') else line for line in lines if line
    ]
