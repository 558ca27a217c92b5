"""Search queries on `text_lines`: keywords, watch terms, inverted index and file-term matrix."""

from pyspark.sql import DataFrame, SparkSession

from termtally.analysis import search
from termtally.jobs.exports import export_index, export_matrix, export_matrix_blocks
from termtally.operators.counting import count_words
from termtally.plans import inputs, sql
from termtally.rules import Rules
from termtally.sources.tables import Tables
from termtally.storage import new_work_dir


def tf_idf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten keywords of each file by TF-IDF score.

    Raw counts rank the same common words highest in every file; TF-IDF down-weights them by
    document frequency.

    Returns ``file_name, rnk, word, cnt, n_files, score``.
    """
    return search.extract_keywords(inputs.file_counts(Tables(spark, data_dir)))


TF_IDF_KEYWORDS_SQL = f"""
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_files, count(DISTINCT file_name) OVER () AS n
    FROM {sql.FILE_COUNTS}),
scored AS (SELECT *, cnt * ln(n / n_files) AS score FROM cells WHERE n_files < n)
SELECT file_name, rnk, word, cnt, n_files, score
FROM {sql.top("scored", "file_name", 10, "round(score, 6) DESC, word")}"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a word-to-files inverted index, with posting lists split into blocks of 1000 files.

    Blocks limit the row size even for a word that appears in every file.

    Returns ``word, block_no, n_files, file_names, cnts``.
    """
    tables = Tables(spark, data_dir)
    lines = tables.texts().dropna(subset=["file_name"])
    counts = count_words(lines, tables.default_rules, "file_name")
    return export_index(counts, new_work_dir(spark, "index"))


INVERTED_INDEX_SQL = f"""
SELECT word, block_no, n_files, list(file_name ORDER BY file_name) AS file_names,
       list(cnt ORDER BY file_name) AS cnts
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_files,
             (row_number() OVER (PARTITION BY word ORDER BY file_name) + 999) // 1000 AS block_no
      FROM {sql.FILE_COUNTS})
GROUP BY ALL"""


def file_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the counts as a sparse file-term matrix over an indexed vocabulary.

    This is the input format that statistical tools expect. Words that appear in only one file get
    no ID and are summed in `other_cnt`.

    Returns ``file_name, word_ids, cnts, other_cnt``.
    """
    tables = Tables(spark, data_dir)
    file_names = tables.read("text_lines").select("file_name").dropna().distinct()
    return export_matrix(
        inputs.file_counts(tables), file_names, new_work_dir(spark, "matrix")
    )


_NUMBERED_CELLS = f"""(
    WITH cells AS {sql.FILE_COUNTS}
    FROM cells LEFT JOIN (
        SELECT word, row_number() OVER (ORDER BY sum(cnt) DESC, word) - 1 AS id
        FROM cells GROUP BY word HAVING count(*) >= 2) USING (word))"""

_SPARSE_ROW = """
    coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS word_ids,
    coalesce(list(cnt ORDER BY id) FILTER (id IS NOT NULL), []) AS cnts,
    coalesce(sum(cnt) FILTER (id IS NULL), 0)::BIGINT AS other_cnt"""

FILE_TERM_MATRIX_SQL = f"""
SELECT file_name, {_SPARSE_ROW}
FROM (SELECT DISTINCT file_name FROM {sql.NAMED_LINES})
LEFT JOIN {_NUMBERED_CELLS} USING (file_name) GROUP BY file_name"""


def file_term_blocks(
    spark: SparkSession, data_dir: str, block_words: int = 4096
) -> DataFrame:
    """Save the sparse file-term matrix in blocks of `block_words` word IDs (4,096 by default).

    Row size is bounded regardless of file size, so this format also suits a skewed corpus in which
    one file holds much of the text.

    Returns ``file_name, block_no, word_ids, cnts, other_cnt``.
    """
    counts = inputs.file_counts(Tables(spark, data_dir))
    return export_matrix_blocks(counts, new_work_dir(spark, "matrix"), block_words)


FILE_TERM_BLOCKS_SQL = f"""
SELECT file_name, coalesce(id // 4096, 0) AS block_no, {_SPARSE_ROW}
FROM {_NUMBERED_CELLS} GROUP BY file_name, block_no"""

_TERM_MATCHES = f"""(
    WITH terms AS (SELECT term_id, {sql.tokens("term")} AS wanted FROM watch_terms),
    lines AS MATERIALIZED (SELECT *, {sql.tokens()} AS parts FROM {sql.NUMBERED_LINES}),
    starts AS MATERIALIZED (
        SELECT term_id, wanted, row_id, pos
        FROM (SELECT row_id, unnest(parts) AS word, unnest(range(1, len(parts) + 1)) AS pos
              FROM lines)
        JOIN terms ON word = wanted[1])
    SELECT *, pos + len(wanted) AS beyond FROM starts JOIN lines USING (row_id)
    WHERE parts[pos:pos + len(wanted) - 1] = wanted)"""


def watch_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each watch term (word or phrase), including terms with no matches.

    Terms are tokenized like lines and no filters are applied, so stop words can be matched too.

    Returns ``term_id, cnt, n_lines, n_files``.
    """
    tables = Tables(spark, data_dir)
    return search.count_terms(tables.texts(), tables.read("watch_terms"), Rules())


WATCH_TERM_COUNTS_SQL = f"""
SELECT term_id, count(pos) AS cnt, count(DISTINCT row_id) AS n_lines,
       count(DISTINCT file_name) AS n_files
FROM watch_terms LEFT JOIN {_TERM_MATCHES} USING (term_id) GROUP BY term_id"""


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every occurrence of the watch terms with five tokens of context on each side.

    This keyword-in-context (KWIC) view shows how a term is used, which counts alone cannot.

    Returns ``term_id, line_id, pos, file_name, line_no, left_context, right_context``.
    """
    tables = Tables(spark, data_dir)
    return search.find_terms_in_context(
        tables.texts(), tables.read("watch_terms"), Rules()
    )


CONCORDANCE_SQL = f"""
SELECT DISTINCT term_id, line_id, pos, file_name, line_no,
       coalesce(array_to_string(parts[greatest(pos - 5, 1):pos - 1], ' '), '') AS left_context,
       coalesce(array_to_string(parts[beyond:beyond + 4], ' '), '') AS right_context
FROM {_TERM_MATCHES}"""


def files_ranked_for_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten files most relevant to each watch term.

    Files are scored with BM25, which normalizes for document length.

    Returns ``term_id, rnk, file_name, score``.
    """
    tables = Tables(spark, data_dir)
    terms = tables.read("watch_terms")
    return search.rank_files(inputs.file_counts(tables), terms, tables.default_rules)


FILES_RANKED_FOR_TERMS_SQL = f"""
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS d, count(DISTINCT file_name) OVER () AS n,
           sum(cnt) OVER (PARTITION BY file_name) / sum(cnt) OVER () AS file_share
    FROM {sql.FILE_COUNTS}),
wanted AS (
    SELECT DISTINCT term_id, word
    FROM {sql.word_rows("(SELECT term_id, term AS line FROM watch_terms)")}),
scored AS (
    SELECT term_id, file_name,
           sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * cnt
               / (cnt + 0.3 + 0.9 * file_share * n)) AS score
    FROM cells JOIN wanted USING (word) GROUP BY ALL)
SELECT term_id, rnk, file_name, score
FROM {sql.top("scored", "term_id", 10, "round(score, 6) DESC, file_name")}"""
