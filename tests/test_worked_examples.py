"""Small test cases with hand-computed expected rows. Most include a tie."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from termtally import Rules
from termtally.analysis import (
    attribution,
    audits,
    comparisons,
    history,
    search,
    tuning,
    vocabulary,
)
from termtally.jobs.exports import export_matrix, export_matrix_blocks
from termtally.jobs.saved_counts import reconcile_totals, refilter
from termtally.operators.ranking import (
    rank_corpus_words,
    top_k_per_row,
    top_k_with_ties,
)
from termtally.operators.words import word_sequences
from termtally.session import local_table
from termtally.sources.tables import SCHEMAS
from termtally.streaming.trending import detect_surges
from tests.awkward_tables import START
from tests.support import assert_same_rows, make_lines_df, collect_sorted_rows

DAYS = [(START + timedelta(day)).date() for day in range(10)]
FILE_WORD_COUNTS_SCHEMA = "file_name string, word string, cnt long"


def assert_result_rows(result_df, *expected):
    assert_same_rows(collect_sorted_rows(result_df), list(expected))


@pytest.fixture
def file_counts(spark):
    rows = [
        ("a", "oak", 2),
        ("a", "elm", 2),
        ("b", "oak", 2),
        ("b", "elm", 2),
        ("c", "ash", 4),
    ]
    return local_table(spark, rows, FILE_WORD_COUNTS_SCHEMA)


@pytest.fixture
def one_list(spark):
    counts = [
        ("group", "g", *row)
        for row in [("oak", 4), ("ash", 2), ("elms", 1), ("yews", 1)]
    ]
    return local_table(spark, counts, "scope string, grp string, word string, cnt long")


@pytest.fixture
def revisions(spark):
    initial_rows = [("a", "oak oak elm", START), ("b", "ash", START)]
    files_df = local_table(spark, initial_rows, SCHEMAS["text_files"])
    changes = [
        (2, "a", "put", "elm oak", 0),
        (1, "a", "put", "oak elm", 0),
        (1, "a", "put", "oak elm", 0),
        (3, "b", "touch", None, 1),
        (4, "b", "delete", "ignored", 2),
        (5, "c", "put", "yew yew", 2),
        (6, "_hidden", "put", "fir fir fir", 2),
    ]
    change_rows = [(*change, START + timedelta(day), START) for *change, day in changes]
    return files_df, local_table(spark, change_rows, SCHEMAS["file_changes"])


def test_word_deltas(revisions):
    result_df = history.compute_word_deltas(*revisions, Rules())
    assert_result_rows(
        result_df, (1, "oak", "a", 2, 1), (4, "ash", "b", 1, 0), (5, "yew", "c", 0, 2)
    )


def test_daily_top_words(revisions):
    assert_result_rows(
        history.daily_top_words(*revisions, Rules(), k=2),
        *(
            (day, rnk, word, 1)
            for day in DAYS[:2]
            for rnk, word in [(1, "ash"), (2, "elm")]
        ),
        (DAYS[2], 1, "yew", 2),
        (DAYS[2], 2, "elm", 1),
    )


def test_reconcile_and_refilter(spark):
    counts = {
        "fine": {"a": 1, "b": 1, "all": 2},
        "huge": {"a": 2**31 - 1, "b": 1, "all": -(2**31)},
        "lone": {"all": 3},
        "off": {"a": 1, "all": 2},
        "part": {"a": 4, "all": None},
    }
    rows = [
        (1, f"{word}------{name}", n)
        for word in counts
        for name, n in counts[word].items()
    ]
    records_df = local_table(spark, rows + rows[:1], SCHEMAS["legacy_counts"])
    assert_result_rows(
        reconcile_totals(records_df),
        (1, "huge", -(2**31), 2**31, "overflow"),
        (1, "lone", 3, None, "no_files"),
        (1, "off", 2, 1, "mismatch"),
        (1, "part", None, 4, "no_total"),
    )
    assert_result_rows(
        refilter(records_df, Rules(stop_words=["huge", "part"], min_length=4)),
        (1, "corpus", "all", "fine", 2),
        (1, "group", "a", "fine", 1),
        (1, "group", "b", "fine", 1),
    )


def test_surge_thresholds_are_inclusive(spark):
    daily_counts = {
        0: {"oak": 19, "elm": 1},
        7: {"elm": 10, "ash": 9, "oak": 1},
        8: {"oak": 10},
    }
    rows = [
        (DAYS[day], *entry)
        for day in daily_counts
        for entry in daily_counts[day].items()
    ]
    result_df = detect_surges(
        local_table(spark, rows, "day_utc date, word string, cnt long"), 10, 5
    )
    assert_result_rows(
        result_df, (DAYS[7], "elm", 10, 1, 5.0), (DAYS[8], "oak", 10, 1, 10.0)
    )


def test_keyness_ranking_and_tf_idf_keywords(file_counts):
    # Of four occurrences, a third would be expected in the file and two thirds elsewhere.
    tied_keyness = 2 * (2 * math.log(2 / (4 / 3)) + 2 * math.log(2 / (8 / 3)))
    assert_result_rows(
        comparisons.rank_by_keyness(file_counts, "file_name", k=1, min_count=2),
        ("a", 1, "elm", 2, 2, tied_keyness),
        ("b", 1, "elm", 2, 2, tied_keyness),
        ("c", 1, "ash", 4, 0, 8 * math.log(3)),
    )
    result_df = search.extract_keywords(file_counts, 1)["file_name", "word", "score"]
    tied_rows = [(name, "elm", 2 * math.log(1.5)) for name in "ab"]
    assert_result_rows(result_df, *tied_rows, ("c", "ash", 4 * math.log(3)))


def test_term_search(spark, file_counts):
    terms_df = local_table(
        spark, [(1, "OAK elm"), (2, "fir"), (3, None)], SCHEMAS["watch_terms"]
    )
    score = 2 * math.log(1 + 1.5 / 2.5) * 2.2 * 2 / (2 + 1.2)
    assert_result_rows(
        search.rank_files(file_counts, terms_df, Rules()),
        (1, 1, "a", score),
        (1, 2, "b", score),
    )
    lines_df = make_lines_df(spark, "An oak, elm; oak elm", "oak")
    result_df = search.count_terms(lines_df.union(lines_df), terms_df, Rules())
    assert_result_rows(result_df, (1, 4, 2, 1), (2, 0, 0, 0), (3, 0, 0, 0))
    result_df = search.find_terms_in_context(
        lines_df.union(lines_df), terms_df, Rules(), context=1
    )
    assert_result_rows(
        result_df, (1, 1, 2, "f", 1, "an", "oak"), (1, 1, 4, "f", 1, "elm", "")
    )


@pytest.mark.parametrize("profiles_per_block", [1, 100])
def test_author_attribution(spark, monkeypatch, profiles_per_block):
    monkeypatch.setattr(attribution, "_PROFILES_PER_BLOCK", profiles_per_block)
    texts = [("1", "a a a b"), ("2", "a b b b"), ("3", "a b"), ("4", "a")]
    files = [(1, "1", "zed"), (2, "2", "amy"), (3, "3", None), (4, "4", None)]
    result_df = attribution.attribute_authors(
        local_table(spark, texts, "file_name string, line string"),
        local_table(spark, files, "file_id long, file_name string, author string"),
        Rules(),
    )
    assert_result_rows(result_df, (3, "amy", 1.0), (4, "zed", 1.0))


def test_trends_rollups_and_top_words_per_language(spark, file_counts):
    rate_per_million = 500_000.0
    assert_result_rows(
        comparisons.compute_word_trends(file_counts, "file_name", k=2).filter(
            "word = 'elm'"
        ),
        ("elm", "a", 2, rate_per_million, None),
        ("elm", "b", 2, rate_per_million, rate_per_million),
        ("elm", "c", 0, 0.0, rate_per_million),
    )
    genre_counts_df = file_counts.selectExpr("if(file_name < 'c', 'verse', null)", "*")
    assert_result_rows(
        comparisons.rollup_top_words(
            genre_counts_df.toDF("genre", "author", "word", "cnt"), 1
        ).drop("rnk"),
        ("author", None, "c", "ash", 4),
        ("author", "verse", "a", "elm", 2),
        ("author", "verse", "b", "elm", 2),
        ("corpus", None, None, "ash", 4),
        ("genre", None, None, "ash", 4),
        ("genre", "verse", None, "elm", 4),
    )
    stop_word_rows = [("a", "elm"), ("any", "oak"), ("any", "ash")]
    stop_words_df = local_table(spark, stop_word_rows, "list_name string, word string")
    language_counts_df = file_counts.toDF("lang", "word", "cnt")
    result_df = comparisons.top_words_per_language(
        language_counts_df, stop_words_df, "any"
    )
    assert_result_rows(result_df, ("a", 1, "oak", 2), ("b", 1, "elm", 2))


def test_nearest_lists(file_counts):
    result_df = comparisons.find_nearest_lists(
        file_counts.toDF("author", "word", "cnt")
    )
    assert_result_rows(
        result_df, ("a", "b", 1, 2, 1.0, 0.0), ("b", "a", 1, 2, 1.0, 0.0)
    )


def test_matrix_and_block_exports(spark, file_counts, output):
    file_names_df = local_table(spark, [(name,) for name in "abcd"], "file_name string")
    matrix_df = export_matrix(file_counts, file_names_df, f"{output}/whole")
    nonempty_rows = [(name, [0, 1], [2, 2], 0) for name in "ab"]
    assert_result_rows(matrix_df, *nonempty_rows, ("c", [], [], 4), ("d", [], [], 0))
    assert_result_rows(
        spark.read.parquet(f"{output}/whole/vocabulary"),
        (0, "elm", 4, 2),
        (1, "oak", 4, 2),
    )
    blocks_df = export_matrix_blocks(file_counts, f"{output}/cut", block_words=1)
    assert_result_rows(
        blocks_df,
        *((name, n, [n], [2], 0) for name in "ab" for n in (0, 1)),
        ("c", 0, [], [], 4),
    )


def test_rankings(spark, one_list, file_counts):
    result_df = top_k_with_ties(one_list, 3)["rnk", "word", "n_tied"]
    assert_result_rows(
        result_df, (1, "oak", 1), (2, "ash", 1), (3, "elms", 2), (3, "yews", 2)
    )
    assert_result_rows(
        rank_corpus_words(file_counts, 2),
        (1, "ash", 4, 1, 1e6 / 3),
        (2, "elm", 4, 2, 1e6 / 3),
    )
    lines_df = make_lines_df(
        spark, "yew oak elm oak", "ox", " ".join(f"w{n:05}" for n in range(60_000))
    )
    result_df = top_k_per_row(word_sequences(lines_df, Rules(), "line_id"), 2)
    assert_result_rows(
        result_df,
        (1, 1, "oak", 2),
        (1, 2, "elm", 1),
        (3, 1, "w00000", 1),
        (3, 2, "w00001", 1),
    )


def test_rule_tuning(spark, one_list, file_counts):
    lines_df = make_lines_df(spark, "oak oak yew elm")
    diff_df = tuning.compare_rules(
        lines_df, Rules(), Rules(stop_words=["oak"]), F.lit("g"), k=1
    )
    group_diff_df = diff_df.filter("grp = 'g'").drop("scope", "grp")
    assert_result_rows(group_diff_df, ("elm", "entered", 1, 1), ("oak", "left", 2, 0))
    assert_result_rows(
        tuning.compute_top_k_coverage(one_list, k=3), ("group", "g", 8, 4, 7 / 8, 1, 4)
    )
    assert_result_rows(
        tuning.profile_word_lengths(one_list), (3, 6, 2, 8, 4), (4, 2, 2, 2, 2)
    )
    result_df = tuning.suggest_stop_words(
        file_counts.withColumn("lang", F.lit("x")), "lang", 2 / 3
    )
    assert_result_rows(result_df, ("x", "elm", 2, 4, 2 / 3), ("x", "oak", 2, 4, 2 / 3))


def test_vocabulary_metrics(spark, one_list, file_counts):
    assert_result_rows(
        vocabulary.compute_lexical_richness(one_list).drop("zipf_slope"),
        ("group", "g", 8, 4, 2, 1.75),
    )
    assert_result_rows(
        vocabulary.compute_lexical_richness(one_list.filter("cnt > 1")).select(
            "zipf_slope"
        ),
        (-1.0,),
    )
    assert_result_rows(
        vocabulary.compute_frequency_spectrum(one_list),
        (1, 2, 4, 1.0),
        (2, 1, 2, 0.75),
        (4, 1, 1, 0.5),
    )
    result_df = vocabulary.compute_dispersion(file_counts, min_count=4)
    assert_result_rows(
        result_df,
        ("ash", 4, 1, "c", 2 / 3),
        ("elm", 4, 2, "a", 1 / 3),
        ("oak", 4, 2, "a", 1 / 3),
    )
    lines_df = make_lines_df(spark, "oak elm", file_name="b").union(
        make_lines_df(spark, "oak oak", file_name="a")
    )
    catalog_rows = [(1, "b", 1600), (2, "a", 1600), (3, "c", None)]
    catalog_df = local_table(
        spark, catalog_rows, "file_id long, file_name string, pub_year int"
    )
    result_df = vocabulary.compute_vocabulary_growth(lines_df, catalog_df, Rules())
    assert_result_rows(
        result_df, (1, "a", 1600, 2, 1, 2, 1), (2, "b", 1600, 2, 1, 4, 2)
    )


def test_token_and_label_audits(spark):
    lines_df = make_lines_df(spark, "The Oak, OAK 12 ox", None)
    rules = Rules(stop_words=["the"])
    assert_result_rows(
        audits.count_filtered_tokens(lines_df, rules), ("f", 2, 5, 1, 1, 1, 2)
    )
    assert_result_rows(
        audits.find_case_variants(lines_df, rules), ("oak", 2, 2, 0, "OAK")
    )
    words_df = local_table(
        spark, [("b’’", 2), ("a’", 2), ("été", 9)], "word string, cnt long"
    )
    assert_result_rows(
        audits.count_non_alphanumeric_characters(words_df), (0x2019, 6, 2, "a’")
    )
    colliding_df = make_lines_df(spark, "x", file_name="a-ll.txt").union(
        make_lines_df(spark, "x", "y", file_name="all")
    )
    result_df = audits.find_label_collisions(colliding_df)
    assert_result_rows(
        result_df, ("a-ll.txt", "all", 1, 2, True), ("all", "all", 2, 2, True)
    )


def test_stop_word_and_pattern_audits(spark):
    def make_rules_df(table_name, *entries):
        rows = [("list", *entry) for entry in enumerate(entries, 1)]
        return local_table(spark, rows, SCHEMAS[table_name])

    lines_df = make_lines_df(spark, "the oak, the elm", "oak")
    stop_words_df = make_rules_df("stop_words", "the", "the", "The", "fir", "")
    result_df = audits.audit_stop_words(lines_df, stop_words_df, Rules())
    expected_statuses = [
        ("used", 2),
        ("repeat", 2),
        ("unmatchable", 0),
        ("unused", 0),
        ("empty", 0),
    ]
    assert [row[3:5] for row in collect_sorted_rows(result_df)] == expected_statuses
    result_df = audits.audit_patterns(
        lines_df, make_rules_df("skip_patterns", "oak|the", "oa", "oa", "(", None)
    )
    unmatched_rows = [
        (status, 0, 0) for status in ("applied", "repeat", "invalid", "empty")
    ]
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        ("applied", 2, 4),
        *unmatched_rows,
    ]
