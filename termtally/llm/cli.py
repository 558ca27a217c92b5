"""Runs one training-data operator as a job, from Parquet to a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from termtally.llm.decontamination import drop_contaminated, find_passages
from termtally.llm.language_id import LanguageProfiles
from termtally.llm.licenses import default_templates, find_notices
from termtally.llm.line_dedup import remove_repeated_lines
from termtally.llm.lm_scoring import RecurrentLanguageModel
from termtally.llm.packing import (
    BestFitSettings,
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from termtally.llm.quality_classifier import ClassifierSettings, SubwordClassifier
from termtally.llm.quality_rules import default_rules, drop_low_quality
from termtally.llm.simhash import drop_near_duplicates, near_duplicate_groups
from termtally.llm.token_counts import count_tokens
from termtally.llm.word_lists import learn_blocked_words
from termtally.session import build_session
from termtally.storage import read_table, require_new_paths, temporary_pins

# A job either returns a DataFrame to write or saves a model itself and returns None.
Job = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the input is missing or the output already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        require_new_paths(spark, options.output)
        with temporary_pins():
            if (result := options.job(spark, options)) is not None:
                result.write.parquet(options.output)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _filter_quality(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    docs = read_table(spark, options.input)
    blocked_words = (
        learn_blocked_words(docs, _read_labels(spark, options))
        if options.labels
        else ()
    )
    return drop_low_quality(docs, default_rules(blocked_words))


def _dedup_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deduplicate repeated sequences of lines, keeping the first occurrence."""
    return remove_repeated_lines(read_table(spark, options.input), options.window)


def _dedup_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep one document from each group of SimHash near duplicates."""
    docs = read_table(spark, options.input)
    groups = near_duplicate_groups(docs, max_distance=options.max_distance)
    return drop_near_duplicates(docs, groups)


def _decontaminate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop documents with at least 5 percent of their words in benchmark passages."""
    docs = read_table(spark, options.input)
    items = read_table(spark, options.benchmark)
    windows = find_passages(docs, items, options.passage_words)
    return drop_contaminated(docs, windows.filter("verbatim"))


def _scan_licenses(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the blocks of text that contain a license notice."""
    docs = read_table(spark, options.input)
    templates_path = options.templates
    templates = (
        read_table(spark, templates_path)
        if templates_path
        else default_templates(spark)
    )
    return find_notices(docs, templates, options.threshold, options.step_words)


def _pack(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    docs = read_table(spark, options.input)
    settings = BestFitSettings(options.max_tokens)
    pieces = split_into_pieces(
        docs, settings.max_tokens, options.tokenizer, options.end_id
    )
    return assemble_sequences(pack_pieces(pieces, settings))


def _count_tokens(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the documents in flat token files, with their offsets and lengths."""
    return count_tokens(spark, options.input, options.separator, options.dtype)


def _fit_languages(spark: SparkSession, options: Namespace) -> None:
    """Fit language profiles on the documents that have a lang label."""
    LanguageProfiles.fit(read_table(spark, options.input)).save(spark, options.output)


def _identify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Name the language of each document, by a model from fit-languages."""
    return LanguageProfiles.load(spark, options.model).predict(
        read_table(spark, options.input)
    )


def _fit_classifier(spark: SparkSession, options: Namespace) -> None:
    """Train a text classifier on labelled documents."""
    docs = read_table(spark, options.input)
    labels = _read_labels(spark, options)
    settings = ClassifierSettings(
        classes=options.classes, max_examples=options.max_examples
    )
    SubwordClassifier.fit(docs, labels, settings).save(spark, options.output)


def _classify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Give each document its class probabilities, by a model from fit-classifier."""
    return SubwordClassifier.load(spark, options.model).predict(
        read_table(spark, options.input)
    )


def _fit_scorer(spark: SparkSession, options: Namespace) -> None:
    """Train a recurrent language model on the documents."""
    RecurrentLanguageModel.fit(read_table(spark, options.input)).save(
        spark, options.output
    )


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute the log10 probability of each document using a model from fit-scorer."""
    return RecurrentLanguageModel.load(spark, options.model).score(
        read_table(spark, options.input)
    )


def _read_labels(spark: SparkSession, options: Namespace) -> DataFrame:
    labels = read_table(spark, options.labels)
    return labels.select("doc_id", labels[options.label_column].alias("label"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Job, input_help: str = "a table of doc_id, text"
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="a new folder")
        return subparser.add_argument

    add_option = add_command("filter-quality", _filter_quality)
    add_option(
        "--labels",
        help="a table of doc_id and a label, 1 for abuse, to learn insults from",
    )
    add_option("--label-column", default="toxic")

    add_option = add_command("dedup-lines", _dedup_lines)
    add_option(
        "--window", type=int, default=3, help="how many lines in a row must repeat"
    )

    add_option = add_command("dedup-documents", _dedup_documents)
    add_option("--max-distance", type=int, default=3, help="how many bits may differ")

    add_option = add_command("decontaminate", _decontaminate)
    add_option("--benchmark", required=True, help="a table of item_id, text")
    add_option(
        "--passage-words",
        type=int,
        default=13,
        help="how many words in a row must match",
    )

    add_option = add_command("scan-licenses", _scan_licenses)
    add_option(
        "--templates", help="a table of label, text; by default the built-in notices"
    )
    add_option(
        "--threshold",
        type=float,
        default=0.8,
        help="the share of a template that must match",
    )
    add_option(
        "--step-words",
        type=int,
        default=32,
        help="at least the longest template's words",
    )

    add_option = add_command("pack", _pack)
    add_option(
        "--tokenizer", help="a tokenizers file; by default the one in $TOKENIZER_DIR"
    )
    add_option("--end-id", type=int, default=1, help="the id that ends a document")
    add_option(
        "--max-tokens",
        type=int,
        default=BestFitSettings.max_tokens,
        help="the length of a sequence",
    )

    add_option = add_command(
        "count-tokens", _count_tokens, "a folder of flat token files"
    )
    add_option(
        "--separator", type=int, required=True, help="the id that ends a document"
    )
    add_option("--dtype", default="<u2", help="the NumPy type of an id")

    add_command("fit-languages", _fit_languages, "a table of text, lang")

    add_option = add_command("fit-classifier", _fit_classifier)
    add_option("--labels", required=True, help="a table of doc_id and a label from 0")
    add_option("--label-column", default="quality")
    add_option("--classes", type=int, default=ClassifierSettings.classes)
    add_option("--max-examples", type=int, default=ClassifierSettings.max_examples)

    add_command("fit-scorer", _fit_scorer)

    for name, job in (
        ("identify", _identify),
        ("classify", _classify),
        ("score", _score),
    ):
        add_command(name, job)(
            "--model", required=True, help="the folder of the saved model"
        )
    return parser
