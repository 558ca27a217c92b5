"""Formatting and parsing of report lines: ``<rank>: <word>,<count>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word may contain commas and colons, so the count starts after the last comma.
_REPORT_LINE_REGEX = r"(?s)\A([1-9][0-9]*): (.+),([0-9]+)\z"


def format_report_line() -> Column:
    """Format the columns `rnk`, `word` and `cnt`. Nothing is quoted or escaped."""
    return F.concat(F.col("rnk"), F.lit(": "), F.col("word"), F.lit(","), F.col("cnt"))


def encode_report_line() -> Column:
    """Like `format_report_line`, but always on one line.

    Tokens never contain line breaks, but saved words can. Such a word is percent-encoded and
    marked by a tab in place of the preceding space. `decode_report_line` reverses the encoding.
    """
    word = F.col("word")
    encoded = F.concat(
        F.col("rnk"), F.lit(":\t"), F.url_encode(word), F.lit(","), F.col("cnt")
    )
    return F.when(word.contains("\n") | word.contains("\r"), encoded).otherwise(
        format_report_line()
    )


def decode_report_line(line: Column) -> Column:
    """Decode a line from `encode_report_line` back to its `format_report_line` form."""
    is_encoded = line.contains("\t") & line.rlike(r"\A[0-9]+:\t")
    return F.when(is_encoded, F.url_decode(F.translate(line, "\t", "+"))).otherwise(
        line
    )


def parse_report_line(line: Column) -> list[Column]:
    """Parse a line into `rnk`, `word` and `cnt`; evaluating any of them fails if it is malformed."""
    parse_error = F.raise_error(F.concat(F.lit("Malformed report line: "), line))
    valid_line = F.when(line.rlike(_REPORT_LINE_REGEX), line).otherwise(parse_error)
    return [
        F.substring_index(valid_line, ":", 1).cast("long").alias("rnk"),
        F.regexp_extract(valid_line, _REPORT_LINE_REGEX, 2).alias("word"),
        F.substring_index(valid_line, ",", -1).cast("long").alias("cnt"),
    ]
