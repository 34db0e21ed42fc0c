"""Command-line interface. Run ``python -m zonetally --help`` to list the commands."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonetally.catalog import discover_jobs
from zonetally.geography import GEOGRAPHIES, Geography, InputError, Run
from zonetally.operators.allocation import AllocationInputs
from zonetally.operators.labels import build_delivered_lookup, filter_pick_rows
from zonetally.operators.tagging import Layer, lot_points
from zonetally.plans.allocation import run_allocation
from zonetally.plans.inputs import load_inputs
from zonetally.plans.intake import ingest_folder
from zonetally.plans.located import Region, sanitize_column_name, take_located_picks
from zonetally.plans.overlays import stage_lots
from zonetally.plans.sittings import ReviewedRun, Stop
from zonetally.plans.staging import STAGINGS
from zonetally.runtime import build_session
from zonetally.sources.files import DBASE_KINDS, ENCODINGS, heads
from zonetally.sources.folders import folder_files
from zonetally.sources.inventory import Inventory
from zonetally.sources.outputs import Output, read_csv
from zonetally.sources.projects import Publication
from zonetally.sources.tables import load_tables


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        result_df = options.action(
            build_session(options.master, dict(options.conf)), options
        )
    except InputError as error:
        parser.exit(2, f"zonetally: {error}\n")
    result_df.show(options.show, truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"out_dir": options.out} if "out_dir" in job_params else {}
    for param in ("year", "layer", "distance"):
        if (value := getattr(options, param)) is not None:
            if param not in job_params:
                raise InputError(f"{options.job} takes no {param}")
            job_kwargs[param] = value
    output = Output(spark, f"{options.out}/results/{options.job}", options.format)
    return output.stage(job(spark, options.data, **job_kwargs))


def _allocate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    run = _run_from_options(options)
    return run_allocation(
        _load_allocation_inputs(spark, options, run.geography, not options.unreviewed),
        run,
        options.out,
    )


def _run_sitting(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    run = ReviewedRun(spark, _run_from_options(options), options.out)
    state = run.stop()
    if state is Stop.NOT_STARTED:
        state = run.start(
            _load_allocation_inputs(spark, options, run.geography, reviewed=False)
        )
    elif options.answer and state in (Stop.GQ_SPLIT, Stop.PUBLISHED):
        state = run.take_gq_picks(
            _read_picks(options, run.publication, run.geography.keys)
        )
    elif options.answer:
        state = run.take_answer(_read_lookup(options, run.publication, run.geography))
    message = (
        "published"
        if state is Stop.PUBLISHED
        else f"waiting for the answer to the {state.value} worklist"
    )
    print(f"{message}: {run.handout(state).current_version()}")
    return run.handout(state).read()


def _locate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    layers = {sanitize_column_name(layer.name): layer for layer in options.layers}
    if options.answer:
        publication = Publication(spark, options.out, options.project, options.year)
        return take_located_picks(
            publication, list(layers), _read_picks(options, publication, list(layers))
        )
    region = Region.load(spark, options.data, options.year)
    aoi = options.aoi_layer
    scope = aoi.name if aoi and not aoi.buffer else aoi
    return region.publish(options.project, layers, options.out, scope, options.snap)


def _publish_layers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    region = Region.load(spark, options.data, options.year)
    return region.publish_each_layer(
        options.out, dict(options.only) or None, options.run_no
    )


def _stage_lots(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lots_df = spark.read.parquet(options.lots)
    if not options.layers:
        return Output(spark, f"{options.out}/parcel_points").stage(lot_points(lots_df))
    shape_dfs = load_tables(spark, options.data, "block_shapes", "zone_shapes")
    return stage_lots(
        lots_df,
        *shape_dfs,
        options.out,
        {sanitize_column_name(layer.name): layer for layer in options.layers},
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ingest_folder(spark, options.folder, options.out)


def _stage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    (_, stage_fn), suffix = STAGINGS[options.kind], (
        ".dbf" if options.kind in DBASE_KINDS else ".csv"
    )
    files_df = folder_files(
        spark, options.folder, options.kind, options.encoding, suffix
    )
    return (
        stage_fn(files_df, options.out, options.id_field)
        if options.kind == "parcels"
        else stage_fn(files_df, options.out)
    )


def _load_allocation_inputs(
    spark: SparkSession,
    options: argparse.Namespace,
    geography: Geography,
    reviewed: bool,
) -> AllocationInputs:
    inventory = Inventory.open(spark, options.inventory) if options.inventory else None
    return load_inputs(
        spark,
        options.data,
        aoi=geography.scoped,
        lookups=reviewed,
        picks=reviewed,
        inventory=inventory,
    )


def _parse_layer(text: str) -> Layer:
    """Parse a layer argument of the form ``name`` or ``name+buffer``."""
    name, separator, distance = text.rpartition("+")
    return (
        Layer(name, float(distance))
        if separator and distance.replace(".", "", 1).isdecimal()
        else Layer(text)
    )


def _run_from_options(options: argparse.Namespace) -> Run:
    geography = GEOGRAPHIES[options.mode].with_columns(
        options.county_column, options.zone_column, options.zone2_column
    )
    return Run(
        options.project,
        replace(geography, null_ratio_to_zero=options.null_ratio_to_zero),
        options.year,
    )


def _read_lookup(
    options: argparse.Namespace, publication: Publication, geography: Geography
) -> DataFrame:
    lookup_df = _read_answer(options, publication, "centroids")
    if (
        options.answer_format == "dbase"
        and build_delivered_lookup(lookup_df, geography).isEmpty()
        and not lookup_df.isEmpty()
    ):
        _, *zone_fields = geography.label_sources.values()
        raise InputError(
            f"no file in {options.answer} has the fields {', '.join(zone_fields)}"
        )
    return lookup_df


def _read_picks(
    options: argparse.Namespace, publication: Publication, keys: Sequence[str]
) -> DataFrame:
    picks_df = _read_answer(options, publication, "picks")
    if filter_pick_rows(picks_df, keys).isEmpty() and not picks_df.isEmpty():
        raise InputError(
            f"no file in {options.answer} names its pieces by {len(keys)} keys"
        )
    return picks_df


def _read_answer(
    options: argparse.Namespace, publication: Publication, kind: str
) -> DataFrame:
    if options.answer_format == "csv":
        return read_csv(publication.spark, options.answer)
    _, stage_fn = STAGINGS[kind]
    files_df = folder_files(
        publication.spark, options.answer, kind, options.encoding, ".dbf"
    )
    if heads(files_df).isEmpty():
        raise InputError(f"no dBase file in {options.answer}")
    return stage_fn(files_df, f"{publication.folder}/answers")


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--out", required=True, help="folder to write to")
    output_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    output_args.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )
    output_args.add_argument(
        "--show", type=int, default=10, help="number of result rows to print"
    )

    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument("--data", required=True, help="folder with the input tables")

    encoding_args = argparse.ArgumentParser(add_help=False)
    encoding_args.add_argument("--encoding", choices=ENCODINGS, default="utf-8")

    answer_args = argparse.ArgumentParser(add_help=False, parents=[encoding_args])
    answer_args.add_argument(
        "--answer", help="file or folder with the analysts' answer to the last worklist"
    )
    answer_args.add_argument(
        "--answer-format", choices=["dbase", "csv"], default="dbase"
    )

    project_args = argparse.ArgumentParser(add_help=False)
    project_args.add_argument("--project", required=True)
    project_args.add_argument("--year", type=int, required=True)

    allocation_args = argparse.ArgumentParser(add_help=False, parents=[project_args])
    mode_help = ", ".join(
        f"{mode} {geography.name}" for mode, geography in GEOGRAPHIES.items()
    )
    allocation_args.add_argument(
        "--mode", type=int, choices=GEOGRAPHIES, required=True, help=mode_help
    )
    for label in ("county", "zone", "zone2"):
        allocation_args.add_argument(
            f"--{label}-column",
            help=f"column with the {label} label, if not the mode's usual one",
        )
    allocation_args.add_argument(
        "--null-ratio-to-zero",
        action="store_true",
        help="publish undecided ratios as 0",
    )
    allocation_args.add_argument(
        "--inventory",
        help="folder of a staged inventory to take the parcels and buildings from",
    )

    parser = argparse.ArgumentParser(
        "zonetally", description="Move block population estimates to planning zones."
    )
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    add_command("list", help="show the ready-made jobs")

    run_parser = add_command(
        "run",
        parents=[data_args, output_args],
        help="run a ready-made job and save its result",
    )
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from 'zonetally list'",
    )
    run_parser.add_argument(
        "--year", type=int, help="estimate year, for the jobs that work on one"
    )
    run_parser.add_argument("--layer", help="zone layer, for the jobs that work on one")
    run_parser.add_argument(
        "--distance", type=float, help="buffer in feet, for the jobs that have one"
    )
    run_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run_parser.set_defaults(action=_run_job)

    stage_parser = add_command(
        "stage",
        parents=[encoding_args, output_args],
        help="parse dBase or CSV files into an input table",
    )
    stage_parser.add_argument("kind", choices=STAGINGS)
    stage_parser.add_argument("folder")
    stage_parser.add_argument(
        "--id-field", default="parcel_id", help="the parcel files' id field"
    )
    stage_parser.set_defaults(action=_stage)

    ingest_parser = add_command(
        "ingest",
        parents=[output_args],
        help="stage a whole drop folder and account for every file",
    )
    ingest_parser.add_argument(
        "folder", help="holds the files as <kind>/<encoding>/<file>"
    )
    ingest_parser.set_defaults(action=_ingest)

    lots_parser = add_command(
        "lots",
        parents=[data_args, output_args],
        help="stage parcels that come as polygons",
    )
    lots_parser.add_argument("lots", help="Parquet table with parcel_id and rings")
    lots_parser.add_argument(
        "layers",
        nargs="*",
        type=_parse_layer,
        metavar="layer",
        help="to tag by area; none gives inner points",
    )
    lots_parser.set_defaults(action=_stage_lots)

    allocate_parser = add_command(
        "allocate",
        parents=[allocation_args, data_args, output_args],
        help="allocate and publish in one go",
    )
    allocate_parser.add_argument(
        "--unreviewed", action="store_true", help="there are no lookups or picks yet"
    )
    allocate_parser.set_defaults(action=_allocate)

    review_parser = add_command(
        "sit",
        parents=[allocation_args, data_args, answer_args, output_args],
        help="go to the next review stop or correct picks",
    )
    review_parser.set_defaults(action=_run_sitting)

    locate_parser = add_command(
        "locate",
        parents=[project_args, data_args, answer_args, output_args],
        help="allocate from geometry or take picks",
    )
    layers_help = "the zone layers to cross, the counties first; park+1320 has a buffer of 1320 feet"
    locate_parser.add_argument(
        "layers", nargs="+", type=_parse_layer, metavar="layer", help=layers_help
    )
    locate_parser.add_argument(
        "--aoi-layer",
        type=_parse_layer,
        help="allocate only the blocks that touch this layer or its buffer",
    )
    locate_parser.add_argument(
        "--snap",
        type=float,
        help="count parcels up to this far off the land for their nearest block",
    )
    locate_parser.set_defaults(action=_locate)

    layers_parser = add_command(
        "layers",
        parents=[data_args, output_args],
        help="publish each zone layer as a project, or replace some",
    )
    layers_parser.add_argument("--year", type=int, required=True)
    layers_parser.add_argument(
        "--only", nargs=2, action="append", default=[], metavar=("PROJECT", "LAYER")
    )
    layers_parser.add_argument(
        "--run-no", type=int, default=1, help="number that the published rows carry"
    )
    layers_parser.set_defaults(action=_publish_layers)
    return parser
