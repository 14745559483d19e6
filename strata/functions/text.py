"""Text Column helpers: keyword flags, markup escaping, context cleaning, templates."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_flag(text, words: Iterable[str]) -> Column:
    """Case-insensitive "contains any of ``words``"; null text is false."""
    lowered = F.lower(_col(text))
    hit = None
    for word in words:
        test = lowered.contains(word.lower())
        hit = test if hit is None else (hit | test)
    return F.coalesce(hit if hit is not None else F.lit(False), F.lit(False))


def escape_xml(text) -> Column:
    """Escape ``&``, ``<`` and ``>`` (in that order) for XML text."""
    c = F.replace(_col(text), F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def escape_attribute(text) -> Column:
    """Escape text for an XML attribute in double quotes."""
    return F.replace(escape_xml(text), F.lit('"'), F.lit("&quot;"))


def clean_context(text, limit: int = 7000) -> Column:
    """Reference-file text made into prompt context.

    Drops blank lines, lines starting ``//`` and lines whose stripped form
    starts with a literal backslash-n; joins the rest with newlines; removes
    every ``<!-- ... -->`` span (also across lines); keeps ``limit`` characters.
    """
    lines = F.split(_col(text), "\n", -1)
    kept = F.filter(
        lines,
        lambda line: ~(line.rlike(r"^\s*$") | line.startswith("//") | line.rlike(r"^\s*\\n")),
    )
    joined = F.array_join(kept, "\n")
    no_comments = F.regexp_replace(joined, r"(?s)<!--.*?-->", "")
    return F.substring(no_comments, 1, limit)


_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def fill_template(template: str, **columns) -> Column:
    """Fill ``{name}`` placeholders of ``template`` with Columns; null if any is null."""
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(_col(columns[m.group(1)]))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def base_name(path) -> Column:
    """Part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def name_stem(path) -> Column:
    """Base name up to its first dot."""
    return F.substring_index(base_name(path), ".", 1)


def partition_value(path, key: str) -> Column:
    """Value of the ``key=value`` directory in a file path (null if absent)."""
    v = F.regexp_extract(_col(path), rf"(?:^|/){re.escape(key)}=([^/]*)", 1)
    return F.when(v == "", F.lit(None)).otherwise(F.url_decode(v))
