"""Brute-force Python checks for queries whose results cannot be expressed in SQL.

Each check takes the query's result rows and a function that runs SQL on the same tables.
"""

import math
import re
import string
import struct
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import timedelta
from itertools import combinations, count

import numpy as np
import pytest

from termtally.plans import comparisons, sql
from tests.awkward_tables import encode_sequence_file
from tests.support import assert_same_rows

Rows = list[tuple]
Select = Callable[[str], Rows]


def grow_stop_list(
    file_counts: Rows, k: int = 10, min_lists: int = 3, one_in: int = 20
) -> Rows:
    """Iteratively add words common to many files' top-k lists to a stop list.

    Takes ``file_name, word, cnt`` rows and recomputes the top-k lists on every iteration.
    """
    files = defaultdict(list)
    for name, word, _ in sorted(file_counts, key=lambda row: (-row[2], row[1])):
        files[name].append(word)
    stop_words = {}
    for iteration in count(1):
        top_k = (
            [word for word in words if word not in stop_words][:k]
            for words in files.values()
        )
        new_stop_words = {
            word: (word, iteration, n)
            for word, n in Counter(word for words in top_k for word in words).items()
            if n >= min_lists and n * one_in >= len(files)
        }
        if not new_stop_words:
            return sorted(stop_words.values())
        stop_words |= new_stop_words


def page_rank(edges: Rows, steps: int) -> Rows:
    """Return ``node, strength, score`` for ``src, dst, weight`` edges given in both directions."""
    strength = Counter()
    for source, _, weight in edges:
        strength[source] += weight
    scores = dict.fromkeys(strength, 1.0)
    for _ in range(steps):
        inflow = Counter()
        for source, target, weight in edges:
            inflow[target] += scores[source] * weight / strength[source]
        scores = {node: 0.15 + 0.85 * inflow[node] for node in scores}
    return sorted((node, strength[node], score) for node, score in scores.items())


def connected_components(edges: Rows) -> dict:
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components |= dict.fromkeys(merged, merged)
    return components


def stop_list_growth(rows: Rows, run_sql: Select) -> None:
    assert rows == grow_stop_list(run_sql(sql.FILE_COUNTS))


def word_centrality(rows: Rows, run_sql: Select) -> None:
    edges = run_sql(f"""
        WITH words AS {sql.WORD_SEQUENCES}
        SELECT a.word, b.word, count(*) FROM words a JOIN words b USING (row_id)
        WHERE abs(a.place - b.place) = 1 AND a.word <> b.word GROUP BY ALL""")
    assert_same_rows(rows, page_rank(edges, steps=20))


def spelling_variant_groups(rows: Rows, run_sql: Select) -> None:
    query = f"(FROM {sql.CORPUS_COUNTS} WHERE length(word) >= 7 AND cnt >= 2 ORDER BY length(word))"
    counts = dict(run_sql(query))
    groups = connected_components(
        [pair for pair in combinations(counts, 2) if _one_edit_apart(*pair)]
    )
    assert rows == sorted(
        (
            word,
            counts[word],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
            sum(counts[member] for member in group),
        )
        for word, group in groups.items()
    )


def _one_edit_apart(short: str, long: str) -> bool:
    if len(long) - len(short) > 1 or (short[0] != long[0] and short[-1] != long[-1]):
        return False
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def approx_heavy_words(rows: Rows, run_sql: Select) -> None:
    counts = dict(run_sql(sql.CORPUS_COUNTS))
    total = sum(counts.values())
    reported = [word for word, _, _ in rows]
    assert len(reported) == len(set(reported))
    assert set(reported) >= {
        word for word, cnt in counts.items() if cnt * 1000 >= total
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert counts[word] * 2000 >= total
        assert abs(estimate - counts[word]) * 2000 <= total


def _approx_size(true_size: int):
    return pytest.approx(true_size, rel=0.05, abs=2)


def approx_vocabulary_size(rows: Rows, run_sql: Select) -> None:
    sizes = run_sql(f"""
        SELECT scope, grp, sum(cnt), count(*) FROM {sql.scoped_counts(sql.CATALOGED_WORDS, "author")}
        GROUP BY ALL ORDER BY scope, grp NULLS FIRST""")
    assert rows == [(*exact, _approx_size(size)) for *exact, size in sizes]


def approx_rolling_vocabulary(rows: Rows, run_sql: Select) -> None:
    daily_words = run_sql(f"""
        SELECT DISTINCT {sql.utc_date("written_at")}, word FROM {sql.WORDS}
        WHERE written_at IS NOT NULL""")

    def vocab_size(end, n_days):
        start = end - timedelta(n_days - 1)
        return _approx_size(
            len({word for day, word in daily_words if start <= day <= end})
        )

    days = sorted({day for day, _ in daily_words})
    assert rows == [
        (day, vocab_size(day, 1), vocab_size(day, 7), vocab_size(day, 100_000))
        for day in days
    ]


def approx_frequency_lookup(rows: Rows, run_sql: Select) -> None:
    counts = Counter(dict(run_sql(sql.CORPUS_COUNTS)))
    total = counts.total()
    watch_words = run_sql(
        sql.counts(sql.word_rows("(SELECT term AS line FROM watch_terms)"))
    )
    assert [(word, n) for word, _, n in rows] == sorted(
        (word, total) for word, _ in watch_words
    )
    errors = [estimate - counts[word] for word, estimate, _ in rows]
    assert all(error >= 0 for error in errors)
    assert sum(error * 10_000 <= total for error in errors) >= 0.95 * len(rows)


def sampled_top_words(rows: Rows, run_sql: Select) -> None:
    bounds = run_sql(f"""
        SELECT word, sum(cnt), 30 + 20 * sqrt(sum(cnt * cnt))
        FROM {sql.counts(sql.WORDS, "line_id")} GROUP BY word""")
    estimates = {word: estimate for _, word, estimate in rows}
    assert bool(rows) == bool(bounds)
    assert [row[0] for row in rows] == list(range(1, min(len(rows), 100) + 1))
    assert list(estimates) == sorted(
        estimates, key=lambda word: (-estimates[word], word)
    )
    assert all(estimate % 10 == 0 for estimate in estimates.values())
    for word, cnt, tolerance in bounds:
        if word in estimates:
            assert abs(estimates[word] - cnt) <= tolerance
        else:
            assert cnt - tolerance <= rows[-1][2]


def _unit_vectors(run_sql: Select) -> tuple[list[str], np.ndarray]:
    tfidf_rows = run_sql(f"""
        SELECT file_name, dense_rank() OVER (ORDER BY word) - 1, cnt * ln(n / d)
        FROM (SELECT *, count(*) OVER (PARTITION BY word) AS d,
                     count(DISTINCT file_name) OVER () AS n FROM {sql.FILE_COUNTS})
        WHERE d >= 2 AND d < n""")
    file_index = {
        name: i for i, name in enumerate(sorted({row[0] for row in tfidf_rows}))
    }
    vectors = np.zeros((len(file_index), len({row[1] for row in tfidf_rows})))
    for name, word_id, weight in tfidf_rows:
        vectors[file_index[name], word_id] = weight
    return list(file_index), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _ranked_lists(rows: Rows) -> dict[str, list[float]]:
    """Validate ``item, other, rnk, similarity`` rows and return each item's ranked similarities."""
    similarities = defaultdict(list)
    for item, other, rnk, similarity in sorted(rows, key=lambda row: row[2]):
        similarities[item].append(similarity)
        assert (
            item != other
            and rnk == len(similarities[item]) <= 5
            and 0 < similarity <= 1
        )
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(
        scores == sorted(scores, reverse=True) for scores in similarities.values()
    )
    return similarities


def assert_close_neighbors(rows: Rows, names: list[str], vectors: np.ndarray) -> None:
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    item_index = {name: i for i, name in enumerate(names)}
    for item, other, _, similarity in rows:
        assert math.isclose(
            similarity, cosines[item_index[item], item_index[other]], abs_tol=1e-9
        )
    total_similarity = sum(map(sum, _ranked_lists(rows).values()))
    assert total_similarity >= 0.8 * np.sort(cosines, axis=1)[:, -5:].sum()


def related_files(rows: Rows, run_sql: Select) -> None:
    assert_close_neighbors(rows, *_unit_vectors(run_sql))


def similar_words(rows: Rows, run_sql: Select) -> None:
    pmi_rows = run_sql(f"""
        WITH words AS {sql.WORD_SEQUENCES},
        pairs AS (
            SELECT a.word, b.word AS context, count(*) AS cnt
            FROM words a JOIN words b USING (row_id)
            WHERE abs(a.place - b.place) <= 2 AND a.word <> b.word GROUP BY ALL),
        totals AS (
            SELECT word, sum(cnt) AS total, total ** 0.75 / sum(total ** 0.75) OVER () AS chance
            FROM pairs GROUP BY word)
        SELECT p.word, context, ln(cnt / w.total / c.chance) AS pmi
        FROM pairs p JOIN totals w USING (word) JOIN totals c ON c.word = context
        WHERE w.total >= 50 AND pmi > 0""")
    word_index = {name: i for i, name in enumerate({row[0] for row in pmi_rows})}
    context_index = {name: i for i, name in enumerate({row[1] for row in pmi_rows})}
    vectors = np.zeros((len(word_index), len(context_index)))
    for word, context, pmi in pmi_rows:
        vectors[word_index[word], context_index[context]] = pmi
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert_close_neighbors(rows, list(word_index), vectors)


def nearest_authors(rows: Rows, run_sql: Select) -> None:
    metrics = {
        frozenset(row[:2]): row[2:] for row in run_sql(comparisons.TOP_LIST_OVERLAP_SQL)
    }
    assert_same_rows(
        [row[3:] for row in rows], [metrics[frozenset(row[:2])] for row in rows]
    )
    overlaps_by_author = defaultdict(list)
    for pair, (n_shared, *_) in metrics.items():
        for author in pair:
            overlaps_by_author[author].append(n_shared)
    best_total = sum(
        sum(sorted(overlaps)[-5:]) for overlaps in overlaps_by_author.values()
    )
    assert sum(row[3] for row in rows) >= 0.9 * best_total


def file_clusters(rows: Rows, run_sql: Select) -> None:
    names, vectors = _unit_vectors(run_sql)
    assert [name for name, _ in rows] == names
    assert all(0 <= cluster < 12 for _, cluster in rows)

    def cohesion(clusters: np.ndarray) -> float:
        return sum(
            np.linalg.norm(vectors[clusters == label].sum(axis=0))
            for label in range(12)
        )

    if len(names) >= 150:
        assignments = np.array([cluster for _, cluster in rows])
        assert cohesion(assignments) >= 1.1 * cohesion(np.arange(len(names)) % 12)


def topic_model(rows: Rows, run_sql: Select) -> None:
    file_counts = run_sql(sql.FILE_COUNTS)
    mixtures = defaultdict(dict)
    topics = defaultdict(dict)
    for kind, topic, item, rnk, weight in rows:
        (mixtures[item] if kind == "file" else topics[topic])[rnk] = weight
    assert set(mixtures) == {name for name, _, _ in file_counts}
    assert set(topics) == set(range(12) if file_counts else [])
    assert all(
        sum(mixture.values()) == pytest.approx(1) for mixture in mixtures.values()
    )
    if len(mixtures) >= 150:
        top_topics = Counter(
            topic for kind, topic, _, rnk, _ in rows if (kind, rnk) == ("file", 1)
        )
        assert (
            sum(n_files >= len(mixtures) / 50 for n_files in top_topics.values()) >= 9
        )
    for weights in [*mixtures.values(), *topics.values()]:
        assert all(
            weights[rnk] >= weights[rnk + 1] - 1e-6 for rnk in range(1, len(weights))
        )


def genre_classifier(rows: Rows, run_sql: Select) -> None:
    genres = dict(
        run_sql(
            f"SELECT DISTINCT file_id, genre FROM {sql.CATALOGED_WORDS} WHERE file_id NOT NULL"
        )
    )
    training = {
        file: genre for file, genre in genres.items() if genre is not None and file % 5
    }
    assert [row[0] for row in rows] == sorted(genres.keys() - training.keys())
    assert all(
        genre in training.values() and 0 <= score <= 1 for _, genre, score in rows
    )
    if len(training) >= 100:
        assert (
            np.mean([genre == genres[file] for file, genre, _ in rows if genres[file]])
            >= 0.65
        )


def flat_report_verification(rows: Rows, run_sql: Select) -> None:
    stop_words = {word for (word,) in run_sql(sql.GENERAL_STOP_WORDS)}
    true_counts = defaultdict(Counter)
    reports = defaultdict(dict)
    for run_id, name, content in run_sql(
        "FROM archive_texts WHERE file_name[1] NOT IN ('_', '.')"
    ):
        text = content.decode("utf-8-sig", errors="replace").lower()
        words = [
            token
            for token in re.split(f"[{re.escape(string.punctuation)} \t\r\n\f]", text)
            if len(token.encode("utf-16-le")) >= 6 and token.strip(string.digits)
        ]
        for label in {re.sub("(?s).txt", "", name).replace("-", ""), "all"}:
            true_counts[run_id, f"{label}-r-00000"].update(
                w for w in words if w not in stop_words
            )
    for run_id, name, line_no, line in run_sql("FROM archive_reports"):
        reports[run_id, name][line_no] = line or ""
    expected = []
    for key in sorted({*reports, *(key for key in true_counts if true_counts[key])}):
        counts, lines = true_counts[key], reports[key]
        words = {
            rnk: line.partition(": ")[2].rpartition(",")[0]
            for rnk, line in lines.items()
        }
        known = [(rnk, word) for rnk, word in words.items() if counts[word]]
        correct = {
            word for rnk, word in known if lines[rnk] == f"{rnk}: {word},{counts[word]}"
        }
        expected_by_rank = dict(
            enumerate(sorted(counts.values(), reverse=True)[:100], 1)
        )
        cases = {
            "missing": not lines,
            "orphan": not counts,
            "wrong": len(correct) < len(lines),
            "agrees": {rnk: counts[word] for rnk, word in words.items()}
            == expected_by_rank,
            "incomplete": True,
        }
        expected.append(
            (*key, len(lines), len(correct), next(filter(cases.get, cases)))
        )
    assert rows == expected


def _parse_complete_records(content: bytes) -> Rows:
    pos, records = len(encode_sequence_file()), []
    if len(content) < pos or content[: pos - 16] != encode_sequence_file()[:-16]:
        return []
    while pos + 8 <= len(content):
        size, key_size = struct.unpack_from(">ii", content, pos)
        record = content[pos + 8 : pos + 8 + size]
        pos = pos + (20 if size == -1 else 8 + size)
        if len(record) == size:
            key = record[{0x8F: 2, 0x8E: 3}.get(record[0], 1) : key_size]
            records.append(
                (key.decode(errors="replace"), *struct.unpack(">i", record[key_size:]))
            )
    return records if pos == len(content) else []


def sequence_file_rerank(rows: Rows, run_sql: Select) -> None:
    group_counts = defaultdict(Counter)
    for run_id, _, content in run_sql(f"FROM sequence_files WHERE {sql.IS_VISIBLE}"):
        for key, cnt in _parse_complete_records(content):
            word, _, name = key.rpartition("------")
            if word and name and cnt > 0 and not re.search("[\r\n]", key):
                scope = "corpus" if name == "all" else "group"
                group_counts[run_id, scope, name.removesuffix(".txt").replace("-", "")][
                    word
                ] += cnt
    assert rows == [
        (*key, rnk, word, counts[word], f"{rnk}: {word},{counts[word]}")
        for key, counts in sorted(group_counts.items())
        for rnk, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word))[:100], 1
        )
    ]
