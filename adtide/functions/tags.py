"""Tag lists of report rows: ``name=value`` tokens separated by commas.

Only tag *names* are kept; values are discarded.  A name is the text of a
token before its first ``=`` (the whole token when it has none), untrimmed
and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A name or token is blank when every character is at most U+0020 (the rule
# of Java's String.trim); it is kept only if it has a character above that.
VISIBLE_CHAR = r"[^\x00-\x20]"
# A name is invalid if it contains any of . $ # | : or two consecutive
# single quotes (one quote is allowed).
FORBIDDEN_NAME = r"[.$#|:]|''"



def empty_names() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def tag_tokens(pytags: Column | str) -> Column:
    """Comma-separated tokens, empty ones included; NULL for NULL input."""
    return F.split(_col(pytags), ",", -1)


def name_of(token: Column) -> Column:
    """Text before the first ``=``, or the whole token."""
    return F.substring_index(token, "=", 1)


def is_visible(text: Column) -> Column:
    return text.rlike(VISIBLE_CHAR)


def is_valid_name(name: Column) -> Column:
    return is_visible(name) & ~name.rlike(FORBIDDEN_NAME)


def tag_names(pytags: Column | str) -> Column:
    """Names of the non-blank tokens, in order, repeats kept.

    ``a=b=c`` gives ``a``, ``=v`` gives ``''`` and ``flag`` gives ``flag``.
    NULL or empty input gives an empty array.
    """
    kept = F.filter(tag_tokens(pytags), is_visible)
    return F.coalesce(F.transform(kept, name_of), empty_names())


def clean_tag_names(names: Column | str) -> Column:
    """Valid names only, each at its first occurrence."""
    return F.array_distinct(F.filter(_col(names), is_valid_name))


def row_tag_names(pytags: Column | str) -> Column:
    """The distinct valid names of one row's tag list."""
    return clean_tag_names(tag_names(pytags))


def join_names(names: Column | str) -> Column:
    """Distinct names sorted by code point and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(_col(names))), ",")


def merge_tag_names_agg(pytags: Column | str) -> Column:
    """Aggregate: the group's distinct valid names as one sorted string.

    ``''`` (never NULL) when the group has none.  The per-group buffer holds
    distinct name lists, and partial aggregation runs before the shuffle.
    For very wide groups prefer ``operators.rollup.rollup``, whose buffer
    holds only distinct names.
    """
    return join_names(F.flatten(F.collect_set(F.array_sort(row_tag_names(pytags)))))


# SQL form of the merge, registered as session functions.  Spark SQL functions
# cannot aggregate in their body, so the caller collects the names of the rows:
#   SELECT ..., toextract(collect_set(tagnames(pytags))) AS pytags ... GROUP BY ...
# The group's buffer then holds names only, without their values.
TAGNAMES_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION tagnames(pytags STRING)
RETURNS ARRAY<STRING>
RETURN array_sort(array_distinct(filter(
    transform(coalesce(split(pytags, ',', -1), array()), t -> substring_index(t, '=', 1)),
    n -> n rlike '[^\\x00-\\x20]' AND NOT n rlike '[.$#|:]|\'\'')))
"""
TOEXTRACT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION toextract(names ARRAY<ARRAY<STRING>>)
RETURNS STRING
RETURN array_join(array_sort(array_distinct(flatten(names))), ',')
"""


def register_tag_functions(spark: SparkSession) -> None:
    """Register ``tagnames`` and ``toextract``, so SQL can merge tag names beside sums."""
    spark.sql(TAGNAMES_SQL)
    spark.sql(TOEXTRACT_SQL)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
