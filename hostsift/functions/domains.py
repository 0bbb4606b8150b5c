"""Domain grammar and the per-line extraction expressions.

A label is 1-63 ASCII letters, digits or hyphens with no hyphen at either end; a name is labels
joined by dots.  A line yields at most one name, found by the first of three syntaxes that
applies:

* ``adblock``: ``||name^`` followed by anything (rule options are ignored);
* ``hosts``: a sink address (``0.0.0.0``, ``127.0.0.1``, ``::``, ``::1``), whitespace, then the
  longest name found there, cut at the first character that cannot continue it;
* ``bare``: the whole line is a name.

The name is lower-cased and kept only with at least one dot and at most 253 characters.

Two details keep the expressions fast and safe on hostile input.  The repeated label group is
possessive (``*+``): a plain ``*`` makes Java's regex engine recurse once per label, and a
40 KB line of ``a.a.a...`` overflows its stack.  Giving back labels can never produce a match
the greedy pass missed, because the character after a label is then a dot, which none of the
three syntaxes accepts.  Second, the syntax is chosen by a cheap prefix test so each line runs
at most one extracting regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostsift.functions.text import WHITESPACE_CLASS

LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
NAME = LABEL + r"(?:\." + LABEL + r")*+"

# The sink addresses hosts-format feeds point blocked names at.
SINK_PREFIX = r"(?:0\.0\.0\.0|127\.0\.0\.1|::1?)"

ADBLOCK_RE = r"^\|\|(" + NAME + r")\^"
HOSTS_RE = "^" + SINK_PREFIX + WHITESPACE_CLASS + "+(" + NAME + ")"
HOSTS_START_RE = "^" + SINK_PREFIX + WHITESPACE_CLASS
BARE_RE = "^" + NAME + r"\z"

MAX_DOMAIN_LENGTH = 253
MAX_LABEL_LENGTH = 63

FORMATS = ("adblock", "hosts", "bare")


def line_syntax(stripped: Column) -> Column:
    """Which syntax applies to a stripped, non-noise line: 'adblock', 'hosts' or 'bare'.

    Only one can ever match a given line: a ``||`` line is not a name and has no sink prefix,
    and a line with a sink prefix and whitespace contains whitespace, so it is not a name.
    """
    return (
        F.when(stripped.startswith("||"), F.lit("adblock"))
        .when(stripped.rlike(HOSTS_START_RE), F.lit("hosts"))
        .otherwise(F.lit("bare"))
    )


def matched_name(stripped: Column, syntax: Column) -> Column:
    """The name the line's syntax matches (case kept), or NULL when it matches nothing."""
    name = (
        F.when(syntax == "adblock", F.regexp_extract(stripped, ADBLOCK_RE, 1))
        .when(syntax == "hosts", F.regexp_extract(stripped, HOSTS_RE, 1))
        .when(stripped.rlike(BARE_RE), stripped)
    )
    return F.nullif(name, F.lit(""))


def is_publishable(name: Column) -> Column:
    """The final check on a matched name: it has a dot and at most 253 characters."""
    return name.contains(".") & (F.length(name) <= MAX_DOMAIN_LENGTH)


def is_valid_domain(candidate: Column) -> Column:
    """Structural validity: length, a dot, and every label 1-63 characters without edge hyphens.

    Characters and top-level labels are not checked, so ``192.0.2.1`` and ``a_b.com`` pass.
    """
    labels = F.split(candidate, r"\.", -1)
    labels_ok = F.forall(
        labels,
        lambda lab: (F.length(lab) >= 1)
        & (F.length(lab) <= MAX_LABEL_LENGTH)
        & ~lab.startswith("-")
        & ~lab.endswith("-"),
    )
    return (
        (F.length(candidate) <= MAX_DOMAIN_LENGTH)
        & candidate.contains(".")
        & labels_ok
    )


def dot_suffixes(domain: Column) -> Column:
    """All label-boundary suffixes of a domain, itself first: a.b.c -> [a.b.c, b.c, c]."""
    n = F.size(F.split(domain, r"\.", -1))
    return F.transform(
        F.sequence(n, F.lit(1), F.lit(-1)),
        lambda i: F.call_function("substring_index", domain, F.lit("."), -i),
    )


def last_label(domain: Column) -> Column:
    """The text after the last dot (the top-level label)."""
    return F.substring_index(domain, ".", -1)


def parent_name(domain: Column) -> Column:
    """The last two labels of a domain (the domain itself when it has two)."""
    return F.substring_index(domain, ".", -2)
