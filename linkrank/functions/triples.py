"""Lenient N-Triples parsing as JVM-side Column expressions.

An IRI token is ``<``, one or more characters other than ``>``, then ``>``.
The three patterns below are deliberately loose: they are not anchored to the
line start (a commented-out triple still parses), a literal or blank-node
object yields ``''``, and on a four-term line the last term is the object.
Whitespace is Java's ``\\s``: space, tab, newline, vertical tab, form feed, CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inside of the first IRI token anywhere on the line.
SUBJECT_PATTERN = r"<([^>]+)>"
# Inside of the second token of the first two IRI tokens separated by whitespace only.
PREDICATE_PATTERN = r"<([^>]+)>\s+<([^>]+)>"
# Inside of the first IRI token after whitespace and before optional whitespace and a dot.
OBJECT_PATTERN = r"\s+<([^>]+)>\s*\."

# Predicates whose IRI contains this text (case-sensitive) are page links.
LINK_PREDICATE = "wikiPageWikiLink"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def triple_subject(value: Column | str) -> Column:
    """Subject IRI of a dump line, ``''`` when the line has no IRI token."""
    return F.regexp_extract(_col(value), SUBJECT_PATTERN, 1)


def triple_predicate(value: Column | str) -> Column:
    """Predicate IRI of a dump line, ``''`` when no two tokens stand side by side."""
    return F.regexp_extract(_col(value), PREDICATE_PATTERN, 2)


def triple_object(value: Column | str) -> Column:
    """Object IRI of a dump line, ``''`` for literals, blank nodes or a missing dot."""
    return F.regexp_extract(_col(value), OBJECT_PATTERN, 1)


def is_link_predicate(predicate: Column | str, needle: str = LINK_PREDICATE) -> Column:
    """True when the predicate IRI contains ``needle`` (a substring test, so
    ``wikiPageWikiLinkText`` passes as well)."""
    return _col(predicate).contains(needle)


def local_name(iri: Column | str) -> Column:
    """Page title of an IRI: the text after its last ``/``.

    The whole string when it has no ``/``; ``''`` when it is ``''`` or ends in
    ``/``. Distinct IRIs can share a title (``AC/DC`` becomes ``DC``).
    """
    return F.substring_index(_col(iri), "/", -1)
