"""Column expressions for file paths, file names, report labels and report paths."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT_SUFFIX = ".txt"

# Characters that some file systems reject in names. The percent sign must be escaped first.
_RESERVED = "%/\\:\0\r\n"
# An escaped name has a percent sign only before two hex digits, so these cannot collide with one.
_NULL_NAME = "%null"
_EMPTY_NAME = "%empty"
_CONTINUATION_MARKER = "%/%"
_MAX_SEGMENT_BYTES = 240
_MAX_BYTES_PER_CHARACTER = 4


def base_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def is_hidden(path: Column) -> Column:
    """Test whether any segment of a relative path starts with an underscore or a dot."""
    return (
        path.startswith("_")
        | path.startswith(".")
        | path.contains("/_")
        | path.contains("/.")
    )


def label(file_name: Column) -> Column:
    """Derive a report label by removing one trailing ``.txt``, then all hyphens."""
    stem = F.when(file_name.endswith(_TEXT_SUFFIX), _drop_suffix(file_name)).otherwise(
        file_name
    )
    return F.replace(stem, F.lit("-"), F.lit(""))


def flat_label(file_name: Column) -> Column:
    """Derive a flat report label: remove each ``txt`` and its preceding character, then hyphens."""
    return F.replace(F.regexp_replace(file_name, "(?s).txt", ""), F.lit("-"), F.lit(""))


def percent_decode(uri_part: Column) -> Column:
    """Percent-decode a URI path, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))
    return F.when(uri_part.contains("%"), decoded).otherwise(uri_part)


def names_to_path(*names: Column) -> Column:
    """Encode arbitrary strings as the relative path of a text file, ``<first>/<second>.txt``.

    Ordinary names are unchanged. Reserved characters, and a first character that would hide
    the file, are percent-encoded; null is ``%null`` and the empty name ``%empty``; a name too
    long for a file system is split across subfolders. `path_to_names` is the inverse.
    """
    return F.concat(F.concat_ws("/", *map(_escape_name, names)), F.lit(_TEXT_SUFFIX))


def path_to_names(path: Column, n_names: int) -> list[Column]:
    """Decode a path built by `names_to_path` into its original strings."""
    joined = F.replace(_drop_suffix(path), F.lit(_CONTINUATION_MARKER), F.lit(""))
    segments = (
        F.split_part(joined, F.lit("/"), F.lit(index + 1)) for index in range(n_names)
    )
    return [_unescape_name(segment) for segment in segments]


def _drop_suffix(name: Column) -> Column:
    return F.left(name, F.length(name) - len(_TEXT_SUFFIX))


def _escape_name(name: Column) -> Column:
    def escape(text: Column, character: str) -> Column:
        return F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))

    escaped = reduce(escape, _RESERVED, name)
    safe_name = F.regexp_replace(
        F.regexp_replace(escaped, r"\A_", "%5F"), r"\A\.", "%2E"
    )
    segment_regex = f"(?s)(.{{{_MAX_SEGMENT_BYTES // _MAX_BYTES_PER_CHARACTER}}})"
    return (
        F.when(name.isNull(), _NULL_NAME)
        .when(name == "", _EMPTY_NAME)
        .when(F.octet_length(safe_name) <= _MAX_SEGMENT_BYTES, safe_name)
        .otherwise(
            F.regexp_replace(safe_name, segment_regex, f"$1{_CONTINUATION_MARKER}")
        )
    )


def _unescape_name(segment: Column) -> Column:
    return (
        F.when(~segment.contains("%"), segment)
        .when(segment == _EMPTY_NAME, "")
        .when(segment != _NULL_NAME, percent_decode(segment))
    )
