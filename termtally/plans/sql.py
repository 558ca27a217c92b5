"""DuckDB SQL fragments used to build the ``*_SQL`` constants.

Each function returns an expression or a parenthesised subquery. They favour readability over speed
and share no logic with the Spark jobs, so they serve as an independent reference implementation.
"""

from collections.abc import Iterable

from termtally.plans.inputs import DOCUMENT_STOP_WORDS

PUNCTUATED_TOKEN = r"[^[:punct:] \t\n\r\f]+"
SPACED_TOKEN = r"[^ \t\n\r\f]+"
BASE_NAME = "string_split(file_path, '/')[-1]"
IS_VISIBLE = "NOT regexp_matches(file_path, '(^|/)[_.]')"
BODY_TEXT = r"regexp_replace(body, '^\x{FEFF}', '')"

DISTINCT_LINES = "(SELECT DISTINCT * FROM text_lines)"
NAMED_LINES = "(SELECT * FROM text_lines WHERE file_name IS NOT NULL)"
CATALOGED_LINES = """(
    WITH joined AS MATERIALIZED (SELECT * FROM text_lines LEFT JOIN file_catalog USING (file_name))
    SELECT * FROM joined)"""
DOCUMENT_LINES = "(SELECT doc_id, source, text AS line FROM documents)"

FILE_LINES = rf"""(
    SELECT file_path, {BASE_NAME} AS file_name,
           unnest(range(1, len(lines) + 1)) AS line_no, unnest(lines) AS line
    FROM (
        SELECT file_path,
               [rtrim(l, chr(13) || chr(10))
                FOR l IN regexp_extract_all({BODY_TEXT}, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+')] AS lines
        FROM text_files WHERE {IS_VISIBLE}))"""

ORIGINALS = f"""(
    SELECT file_path, NULL::TIMESTAMPTZ AS changed_at, NULL::BIGINT AS change_id,
           {BODY_TEXT} AS line
    FROM text_files WHERE {IS_VISIBLE})"""

CHANGES = f"""(
    SELECT DISTINCT file_path, changed_at, change_id,
           CASE WHEN change_kind = 'put' THEN {BODY_TEXT} END AS line
    FROM file_changes WHERE change_kind IN ('put', 'delete') AND {IS_VISIBLE})"""

VERSIONS = f"(FROM {ORIGINALS} UNION ALL FROM {CHANGES})"

SAVED_RECORDS = """(
    SELECT run_id, cnt::BIGINT AS cnt,
           regexp_extract(count_key, '(?s)^(.*)------(.*)$', 1) AS word,
           regexp_extract(count_key, '(?s)^(.*)------(.*)$', 2) AS file_name
    FROM (SELECT DISTINCT * FROM legacy_counts)
    WHERE word <> '' AND file_name <> '' AND cnt IS NOT NULL)"""


def string_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals. Values are not escaped."""
    return ", ".join(f"'{value}'" for value in values)


def select_stop_words(*list_names: str) -> str:
    """Select the non-null entries of the given stop lists."""
    names_sql = string_literals(list_names)
    return f"SELECT word FROM stop_words WHERE list_name IN ({names_sql}) AND word NOT NULL"


GENERAL_STOP_WORDS = select_stop_words("general")


def tokens(text: str = "line", token: str = PUNCTUATED_TOKEN) -> str:
    """Extract a list of lowercase tokens from a text expression."""
    return f"regexp_extract_all(lower({text}), '{token}')"


def is_word(
    word: str = "word", stop: str = GENERAL_STOP_WORDS, min_length: int = 3
) -> str:
    """Build a predicate that applies the length, integer and stop-word filters to a token."""
    return (
        f"(length({word}) >= {min_length} AND NOT regexp_full_match({word}, '[-+]?[0-9]*')"
        f" AND {word} NOT IN ({stop}))"
    )


def token_rows(lines: str = "text_lines", token: str = PUNCTUATED_TOKEN) -> str:
    """Explode `line` into one row per token, with its text as `word` and its position as `pos`."""
    return f"""(
    SELECT * EXCLUDE (parts), unnest(parts) AS word, unnest(range(1, len(parts) + 1)) AS pos
    FROM (SELECT * EXCLUDE (line), {tokens("line", token)} AS parts FROM {lines}))"""


def word_rows(
    lines: str = "text_lines",
    stop: str = GENERAL_STOP_WORDS,
    token: str = PUNCTUATED_TOKEN,
) -> str:
    """Select the token rows that pass the word filters."""
    return f"(SELECT * FROM {token_rows(lines, token)} WHERE {is_word(stop=stop)})"


def counts(words: str, *group_by: str) -> str:
    """Count word rows as `cnt`, grouped by `group_by` and `word`."""
    return f"(SELECT {', '.join([*group_by, 'word'])}, count(*) AS cnt FROM {words} GROUP BY ALL)"


def scoped_counts(words: str, group_by: str = "file_name") -> str:
    """Count word rows per group and for the corpus."""
    return f"""(
    WITH kept AS {words}
    SELECT 'group' AS scope, {group_by} AS grp, word, count(*) AS cnt FROM kept GROUP BY ALL
    UNION ALL
    SELECT 'corpus', 'all', word, count(*) FROM kept GROUP BY ALL)"""


def top(
    relation: str,
    partition_by: str = "scope, grp",
    k: int | str = 100,
    order_by: str = "cnt DESC, word",
) -> str:
    """Select the top `k` rows of each partition, with the row number as `rnk`."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""(
    SELECT *, row_number() OVER ({partition_clause} ORDER BY {order_by}) AS rnk
    FROM {relation} QUALIFY rnk <= {k})"""


def report(count_table: str) -> str:
    """Select the top 100 words per scope and group, with their formatted report lines."""
    return f"""
    SELECT scope, grp, rnk, word, cnt, rnk || ': ' || word || ',' || cnt AS line
    FROM {top(count_table)}"""


def label(file_name: str = "file_name") -> str:
    """Derive a report label from a file name by removing the ``.txt`` suffix and hyphens."""
    return rf"replace(regexp_replace({file_name}, '\.txt$', ''), '-', '')"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def latest(versions: str, partition_by: str = "file_path") -> str:
    """Select the latest version for each `partition_by` key."""
    return top(versions, partition_by, 1, "changed_at DESC NULLS LAST, change_id DESC")


def replace_each(text: str, regexes: str) -> str:
    """Apply a list of regexes in order, replacing each match with a space."""
    reduce_input = f"list_prepend({text}, coalesce({regexes}, []))"
    return f"list_reduce({reduce_input}, lambda t, r: regexp_replace(t, r, ' ', 'g'))"


def scrubbed_lines(*list_names: str, lines: str = "text_lines") -> str:
    """Select `lines` with `line` lowercased and scrubbed by the pattern lists in order."""
    names_sql = f"[{string_literals(list_names)}]"
    return f"""(
    SELECT t.* REPLACE ({replace_each("lower(line)", "regexes")} AS line)
    FROM {lines} t, (
        SELECT list(skip_regex ORDER BY place) AS regexes
        FROM (SELECT skip_regex, min((list_position({names_sql}, list_name), line_no)) AS place
              FROM skip_patterns WHERE list_name IN {names_sql} AND skip_regex <> '' GROUP BY ALL)))"""


WORDS = word_rows()
CORPUS_COUNTS = counts(WORDS)
FILE_COUNTS = counts(word_rows(NAMED_LINES), "file_name")
SCOPED_COUNTS = scoped_counts(WORDS)
CATALOGED_WORDS = word_rows(CATALOGED_LINES)
DOCUMENT_WORDS = word_rows(DOCUMENT_LINES, string_literals(DOCUMENT_STOP_WORDS))
SOURCE_COUNTS = scoped_counts(DOCUMENT_WORDS, "source")
NUMBERED_LINES = "(SELECT row_number() OVER () AS row_id, * FROM text_lines)"
WORD_SEQUENCES = f"""(
    SELECT row_id, word, row_number() OVER (PARTITION BY row_id ORDER BY pos) AS place
    FROM {word_rows(NUMBERED_LINES)})"""
