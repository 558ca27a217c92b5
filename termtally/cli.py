"""Count and rank the words of text files from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import functions as F

from termtally.jobs.flat_reports import (
    ReportArchive,
    export_flat_reports,
    read_flat_reports,
    verify_flat_reports,
)
from termtally.jobs.old_runs import rerank_old_runs
from termtally.jobs.reports import count_files, rank_saved_counts, report_files
from termtally.jobs.resumable import ResumableReport
from termtally.jobs.verification import verify_files
from termtally.operators.ranking import DEFAULT_K
from termtally.plans.registry import QUERIES
from termtally.rules import DEFAULT_MIN_LENGTH
from termtally.session import build_session
from termtally.sources.report_shelf import VersionedReportStore
from termtally.sources.reports import read_reports
from termtally.sources.rule_files import read_rules
from termtally.sources.sequence_files import read_sequence_files
from termtally.sources.text_files import stream_lines
from termtally.storage import pin, require_folder, require_new_paths, save_table
from termtally.streaming.rankings import FolderReports

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with status 2 on invalid arguments and 1 on a failed check."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("termtally").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.error(str(error))


def _report(options: Options) -> None:
    """Write the top words of each file and of the corpus, and print the run's counters."""
    counters = report_files(
        build_session(),
        options.input,
        options.output,
        k=options.k,
        raw_names=options.raw_names,
        **_rule_options(options),
    )
    print(json.dumps(asdict(counters)))


def _resume(options: Options) -> None:
    """Like report, but resumable after an interruption; prints the report folder."""
    job = ResumableReport(
        build_session(), options.input, options.state, **_rule_options(options)
    )
    print(job.run(options.k, options.publish))


def _count(options: Options) -> None:
    """Save the full count table, and print the run's counters."""
    counters = count_files(
        build_session(), options.input, options.table, **_rule_options(options)
    )
    print(json.dumps(asdict(counters)))


def _rank(options: Options) -> None:
    """Write reports from saved counts, without reading any text."""
    rank_saved_counts(
        build_session(),
        options.table,
        options.output,
        k=options.k,
        quarantine_path=options.quarantine,
    )


def _convert(options: Options) -> None:
    """Convert the SequenceFiles from a MapReduce word count into a table that rank can read."""
    records, errors = read_sequence_files(build_session(), options.input)
    if error := errors.first():
        raise ValueError(f"Cannot convert {error.file_path}: {error.reason}")
    save_table(
        records.withColumn("run_id", F.lit(options.run_id).cast("long")), options.table
    )


def _rerank(options: Options) -> None:
    """Convert the SequenceFiles of legacy runs and rank each run, quarantining corrupt files."""
    rerank_old_runs(
        build_session(), options.runs, options.table, options.output, k=options.k
    )


def _flat(options: Options) -> None:
    """Like report, but into one flat folder of files named <label>-r-00000."""
    spark = build_session()
    rule_options = _rule_options(options)
    export_flat_reports(
        spark, options.input, options.output, k=options.k, **rule_options
    )


def _import(options: Options) -> None:
    """Append one run's flat reports to a stored table, unless that run is already loaded."""
    spark = build_session()
    lines = read_flat_reports(spark, options.reports)
    run_id = F.lit(options.run_id).cast("long")
    ReportArchive(spark, options.archive).load(lines.withColumn("run_id", run_id))


def _publish(options: Options) -> None:
    """Sync a folder to exactly match the current reports in a versioned report store."""
    spark = build_session()
    require_folder(spark, options.shelf)
    VersionedReportStore(spark, options.shelf, options.folder).align_folder()


def _verify(options: Options) -> None:
    """Check existing reports against the texts, accepting any order among tied words."""
    spark = build_session()
    rule_options = _rule_options(options)
    if options.flat:
        paths = options.input, options.reports
        results = verify_flat_reports(spark, *paths, k=options.k, **rule_options)
        failed = pin(results.filter("verdict != 'agrees'"))
    else:
        reports = read_reports(spark, options.reports)
        rules = read_rules(spark, **rule_options)
        results = verify_files(
            reports, options.input, rules, options.k, options.raw_names
        )
        failed = pin(results.filter("not agrees"))
    if n_failed := failed.count():
        failed.show(truncate=False)
        raise SystemExit(f"Lists that disagree with the texts: {n_failed}")
    print("All reports agree with the texts")


def _watch(options: Options) -> None:
    """Keep reports current as new files appear in a folder."""
    spark = build_session()
    rules = read_rules(spark, **_rule_options(options))
    job = FolderReports(spark, options.state, rules, options.k, options.publish)
    lines = stream_lines(spark, options.input, options.files_per_batch)
    if options.every is None:
        job.catch_up(lines)
    else:
        job.run(lines, processingTime=f"{options.every} seconds")


def _query(options: Options) -> None:
    """Run a built-in query on a folder of Parquet tables, and save its result."""
    spark = build_session()
    require_new_paths(spark, options.output)
    save_table(QUERIES[options.name](spark, options.tables), options.output)


def _describe(options: Options) -> None:
    """List the built-in queries, or describe one of them."""
    if options.name:
        print(inspect.getdoc(QUERIES[options.name]))
        return
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _rule_options(options: Options) -> dict:
    return {
        "pattern_files": options.patterns,
        "stop_word_files": options.stop_words,
        "min_length": options.min_length,
    }


def _build_parser() -> argparse.ArgumentParser:
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument("input", help="a text file, a folder tree or a glob")
    rule_file_kwargs = {"action": "append", "default": [], "metavar": "FILE"}
    input_args.add_argument(
        "--patterns", help="regexes to blank out; repeatable", **rule_file_kwargs
    )
    input_args.add_argument(
        "--stop-words", help="words to drop; repeatable", **rule_file_kwargs
    )
    input_args.add_argument(
        "--min-length", type=int, default=DEFAULT_MIN_LENGTH, metavar="N"
    )
    top_k_args = argparse.ArgumentParser(add_help=False)
    top_k_args.add_argument("-k", type=int, default=DEFAULT_K, help="words per report")
    naming_args = argparse.ArgumentParser(add_help=False)
    naming_args.add_argument(
        "--raw-names", action="store_true", help="group by file name, not label"
    )
    publish_args = argparse.ArgumentParser(add_help=False)
    publish_args.add_argument(
        "--publish", metavar="FOLDER", help="keep the current reports here"
    )

    parser = argparse.ArgumentParser(prog="termtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Options], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _report, input_args, top_k_args, naming_args)
    report.add_argument("output", help="a new folder for the reports")

    resume = add_command("resume", _resume, input_args, top_k_args, publish_args)
    resume.add_argument("state", help="the run's folder; give the same one to go on")

    count = add_command("count", _count, input_args)
    count.add_argument("table", help="a new folder for the count table")

    rank = add_command("rank", _rank, top_k_args)
    rank.add_argument("table", help="a count table, or packed count records")
    rank.add_argument("output", help="a new folder for the reports")
    rank.add_argument(
        "--quarantine", metavar="FOLDER", help="a new folder for unusable rows"
    )

    convert = add_command("convert", _convert)
    convert.add_argument(
        "input", help="a folder of SequenceFiles with word------file keys"
    )
    convert.add_argument("table", help="a new folder for the records")
    convert.add_argument("--run-id", type=int, default=1, metavar="N")

    rerank = add_command("rerank", _rerank, top_k_args)
    rerank.add_argument(
        "runs", help="a folder with one folder per run, named by its number"
    )
    rerank.add_argument("table", help="a new folder for the records")
    rerank.add_argument("output", help="a new folder for the reports")

    flat = add_command("flat", _flat, input_args, top_k_args)
    flat.add_argument("output", help="a new folder for the reports")

    load = add_command("import", _import)
    load.add_argument("reports", help="a folder of files named <label>-r-00000")
    load.add_argument("archive", help="the folder of the stored table")
    load.add_argument("--run-id", type=int, required=True, metavar="N")

    publish = add_command("publish", _publish)
    publish.add_argument(
        "shelf", help="the shelf of a refresh, or STATE/reports of a watch"
    )
    publish.add_argument("folder", help="a new folder, or one published to before")

    verify = add_command("verify", _verify, input_args, top_k_args, naming_args)
    verify.add_argument("reports", help="the folder of the reports")
    verify.add_argument(
        "--flat", action="store_true", help="files are named <label>-r-00000"
    )

    watch = add_command("watch", _watch, input_args, top_k_args, publish_args)
    watch.add_argument("state", help="the folder for checkpoints and reports")
    watch.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep looking for new files"
    )
    watch.add_argument("--files-per-batch", type=int, metavar="N")

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="as listed by describe"
    )
    query.add_argument("tables", help="the folder of the tables")
    query.add_argument("output", help="a new folder for the result, as Parquet")

    describe = add_command("describe", _describe)
    describe.add_argument("name", nargs="?", choices=QUERIES, metavar="name")
    return parser
