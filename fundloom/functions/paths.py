"""Column expressions for parsing exchange paths: `<root>/<app>/input/<job>_<staging time>.<extension>`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from fundloom.functions.dates import parse_timestamp

STAGING_TIME_FORMAT = "yyyy-MM-dd-HH-mm-ss-SSSSSS"


def path_segment(path: Column, index: int) -> Column:
    """Return the path segment at a 0-based index, or null if the index is out of range."""
    return get(split(path, "/"), index)


def strip_uri_prefix(uri: Column, depth: int) -> Column:
    """Strip the scheme, the authority and the first `depth` folders from a file URI."""
    return regexp_replace(uri, rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs instead of converting them to spaces."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def app_of(path: Column) -> Column:
    return path_segment(path, 1)


def extract_subfolder(path: Column) -> Column:
    """Return the application subfolder that contains the file, such as 'input' or 'archive'."""
    return path_segment(path, 2)


def folder_of(path: Column) -> Column:
    """Return the parent folder, or an empty string if the path has no '/'."""
    return _before_last(path, "/")


def extract_file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def extension_of(path: Column) -> Column:
    """Return the file extension, or null if the file name has no '.'."""
    return _after_last(extract_file_name(path), ".")


def job_of(path: Column) -> Column:
    """Return the job name: the file stem before its last '_', or an empty string if it has no '_'."""
    return _before_last(_extract_stem(path), "_")


def staged_at(path: Column) -> Column:
    """Parse the staging timestamp from the file name, or return null if there is none."""
    return parse_timestamp(_after_last(_extract_stem(path), "_"), [STAGING_TIME_FORMAT])


def _extract_stem(path: Column) -> Column:
    return regexp_replace(extract_file_name(path), r"\.[^.]*\z", "")


def _before_last(text: Column, separator: str) -> Column:
    return regexp_extract(text, rf"(?s)\A(.*){separator}", 1)


def _after_last(text: Column, separator: str) -> Column:
    return when(text.contains(separator), substring_index(text, separator, -1))
