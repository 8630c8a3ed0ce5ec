"""Expressions for matching tracked tags in post text.

A tag matches regardless of case where no ASCII letter or digit touches it on either side. So
every run of ASCII letters and digits in a tag is a whole run of the text too, and texts can be
matched with a tag list of any length by a join on such runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_PATTERN = r"[A-Za-z0-9]+"
# Characters that match an ASCII letter in a comparison without case, and those letters.
ALIKE = ("Kſİı", "ksii")


def reduced_tag(tag: Column | str) -> Column:
    """Tag with surrounding white space and one leading '#' removed."""
    t = F.col(tag) if isinstance(tag, str) else tag
    return F.regexp_replace(F.regexp_replace(t, r"\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", ""), r"^#", "")


def tag_pattern(tag: Column) -> Column:
    """A regular expression that finds ``tag``, taken literally."""
    quoted = F.concat(F.lit("\\Q"), F.replace(tag, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.concat(F.lit("(?iu)(?<![A-Za-z0-9])"), quoted, F.lit("(?![A-Za-z0-9])"))


def folded(character: Column) -> Column:
    """One form for all cases of a character."""
    return F.lower(F.upper(character))


def tag_key(tag: Column) -> Column:
    """The longest run of letters and digits in ``tag``, or its first character where it has none."""
    runs = F.transform(F.regexp_extract_all(tag, F.lit(RUN_PATTERN), F.lit(0)), lambda r: F.struct(F.length(r).alias("n"), F.lower(r).alias("run")))
    return F.coalesce(F.array_max(runs)["run"], folded(F.substring(tag, 1, 1)))


def text_keys(text: Column, characters: bool) -> Column:
    """Keys of all tags that ``text`` may hold; with ``characters``, also of tags without letters and digits."""
    runs = lambda t: F.regexp_extract_all(t, F.lit(RUN_PATTERN), F.lit(0))
    found = F.when(text.rlike(f"[{ALIKE[0]}]"), F.concat(runs(text), runs(F.translate(text, *ALIKE)))).otherwise(runs(text))
    found = F.transform(found, F.lower)
    if characters:
        found = F.concat(found, F.transform(F.regexp_extract_all(text, F.lit(r"[^A-Za-z0-9\s]"), F.lit(0)), folded))
    return F.array_distinct(found)
