"""Column helpers for URIs, object keys and file names. Values are never trimmed or percent-decoded."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme, optional //authority, then the path up to a query or fragment. Unlike
# parse_url, this accepts spaces and underscores, which object stores allow.
_URI_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?/*([^?#]*)"


def uri_bucket(uri: Column) -> Column:
    """Return the bucket (the URI authority), or an empty string."""
    return F.regexp_extract(uri, _URI_PATTERN, 1)


def uri_key(uri: Column) -> Column:
    """Return the object key (the URI path without leading slashes)."""
    return F.regexp_extract(uri, _URI_PATTERN, 2)


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_prefix(path: Column) -> Column:
    """Return the path up to and including the last slash, or an empty string."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def folder_depths(path: Column) -> Column:
    """Return the depth of each ancestor folder as the array ``0 .. number of slashes``."""
    return F.sequence(F.lit(0), F.length(path) - F.length(F.replace(path, F.lit("/"))))


def leading_segments(path: Column, count: Column) -> Column:
    """Return the first ``count`` path segments, without a trailing slash."""
    return F.call_function("substring_index", path, F.lit("/"), count)


def prefix_at_depth(path: Column, depth: Column) -> Column:
    """Return the folder prefix at ``depth`` with a trailing slash, or an empty string at depth 0."""
    return F.when(depth == 0, "").otherwise(
        F.concat(leading_segments(path, depth), F.lit("/"))
    )


def as_prefix(folder: Column) -> Column:
    """Append a trailing slash unless the folder path is empty or already has one."""
    return F.when((folder == "") | folder.endswith("/"), folder).otherwise(
        F.concat(folder, F.lit("/"))
    )


def replace_suffix(name: Column, old: str, new: str) -> Column:
    """Replace the suffix ``old`` with ``new``. The name must end with ``old``."""
    return F.concat(F.left(name, F.length(name) - len(old)), F.lit(new))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
