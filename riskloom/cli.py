"""Command-line interface for the batch jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from riskloom.features.options import FeatureOptions
from riskloom.model.settings import FOLD_COUNT, PRESETS, QUICK_PRESET, SEED
from riskloom.plans.dataset import build_dataset, read_drop_list
from riskloom.plans.deliveries import load_csv_sources
from riskloom.plans.matrix_reports import drop_list_report, matrix_profile
from riskloom.plans.studies import derive_drop_list
from riskloom.plans.training import score_risk
from riskloom.queries import discover_queries, write_and_reload
from riskloom.runtime import build_session
from riskloom.sources.catalog import SourceCatalog

_PRESETS = {
    **{str(index): preset for index, preset in enumerate(PRESETS)},
    "quick": QUICK_PRESET,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.run(build_session(args.master, dict(args.conf)), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk features and scoring on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("sources", help="folder of source tables, as CSV or Parquet")
    io_parser.add_argument(
        "output", help="folder for the results; use the same one again to resume"
    )
    multiline_help = (
        "whether quoted CSV text holds line breaks; by default a scan finds out"
    )
    io_parser.add_argument(
        "--multiline", action=argparse.BooleanOptionalAction, help=multiline_help
    )
    build_parser = argparse.ArgumentParser(add_help=False)
    build_parser.add_argument(
        "--drop-list",
        metavar="FILE",
        help="text file of matrix columns to leave out, one per line",
    )
    build_parser.add_argument(
        "--row-limit",
        type=int,
        help="trial run on this many rows of each application table",
    )
    build_parser.add_argument(
        "--on-zero",
        choices=("null", "inf"),
        default="null",
        help="a ratio with a zero divisor",
    )
    build_parser.add_argument(
        "--max-indicators",
        type=int,
        help="fail if a table's categories hold more values than this",
    )
    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument("--preset", choices=_PRESETS, default="0")
    model_parser.add_argument(
        "--max-rounds",
        type=int,
        help="the most trees per model, instead of the preset's",
    )
    model_parser.add_argument(
        "--patience", type=int, help="trees without a better AUC before a model stops"
    )
    model_parser.add_argument("--folds", type=int, default=FOLD_COUNT)
    model_parser.add_argument("--seed", type=int, default=SEED)

    add_command("score", _run_score, io_parser, build_parser, model_parser)
    add_command("build", _run_build, io_parser, build_parser)
    add_command("profile", _run_profile, io_parser, build_parser)
    prune_parser = add_command(
        "prune", _run_prune, io_parser, build_parser, model_parser
    )
    prune_parser.add_argument("new_drop_list", help="text file to create")
    prune_parser.add_argument("--steps", type=int, default=3)
    prune_parser.add_argument(
        "--per-step", type=int, default=200, help="features to remove at each step"
    )
    add_command("load", _load, io_parser)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query_parser.add_argument("sources", help="folder of source tables")
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result, instead of printing its first rows",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_training_kwargs(args: argparse.Namespace) -> dict:
    overrides = {
        name: value
        for name in ("max_rounds", "patience")
        if (value := getattr(args, name)) is not None
    }
    preset = replace(_PRESETS[args.preset], **overrides)
    return {"preset": preset, "fold_count": args.folds, "seed": args.seed}


def _get_build_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    drop_list = read_drop_list(spark, args.drop_list) if args.drop_list else ()
    return {
        "sources": SourceCatalog(spark, args.sources, args.multiline),
        "output": args.output,
        "drop_list": drop_list,
        "row_limit": args.row_limit,
        "options": FeatureOptions(args.on_zero, max_indicators=args.max_indicators),
    }


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature matrix, cross-validate, and publish the risk ranking with its reports."""
    result = score_risk(**_get_training_kwargs(args), **_get_build_kwargs(spark, args))
    result.metrics.orderBy("fold").select(
        "fold", "row_count", "auc", "average_precision"
    ).show()
    print(f"Risk ranking: {result.score_file}")


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature matrix."""
    dataset = build_dataset(**_get_build_kwargs(spark, args))
    print(
        f"{len(dataset.columns)} features for {dataset.table.count()} applicants in {args.output}"
    )


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature matrix, profile its columns, and report the effect of each drop list entry."""
    dataset = build_dataset(**_get_build_kwargs(spark, args))
    for name, build_report in {
        "profile": matrix_profile,
        "drop_list_report": drop_list_report,
    }.items():
        print(
            f"{args.output}/{name}: {write_and_reload(build_report(dataset), name, args.output).count()} rows"
        )


def _run_prune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive a drop list from the least important features in the matrix."""
    dataset = build_dataset(**_get_build_kwargs(spark, args))
    report = derive_drop_list(
        dataset.packed,
        args.new_drop_list,
        args.steps,
        args.per_step,
        **_get_training_kwargs(args),
    )
    report.select(
        *(name for name in report.columns if name.startswith("auc_"))
    ).distinct().show()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the source CSV files into typed tables, which later jobs read much faster."""
    for name, table in load_csv_sources(
        spark, args.sources, args.output, args.multiline
    ).items():
        print(f"{name}: {table.count()} rows")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    result = discover_queries()[args.name](spark, args.sources)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
