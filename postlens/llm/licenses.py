"""Find licence notices in texts with ordered signature rules, in DataFrame functions only.

Every rule has keywords, of which each of its matches holds one as a whole word. Only texts
with a keyword are looked at further, and there only the rules that it belongs to. Where detections overlap, one that lies
within a detection of equal or higher priority is suppressed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.license_rules import BASE_PHRASES, SURE, keywords, signatures

#: Characters between words, in a text whose ASCII letters may be capitals.
BETWEEN = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
MARK = "\x01"
RULE = "array<struct<label:string,keywords:array<string>,pattern:string,priority:int,sure:double>>"
LONGEST_MATCH = 24


def _places(line: Column, pattern: Column | str) -> Column:
    """Numbers of the words where matches start; ``line`` is words between single spaces."""
    at = F.concat(F.lit("(?<= )(?="), pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(" )"))
    words = F.split(F.btrim(F.regexp_replace(line, at, F.lit(MARK))), " ")
    return F.filter(F.transform(words, lambda w, i: F.when(w.startswith(MARK), i)), lambda i: i.isNotNull())


def _matched_words(words: Column, start: Column, pattern: Column) -> Column:
    """Number of words that the match at ``start`` spans."""
    rest = F.concat(F.array_join(F.slice(words, start + 1, LONGEST_MATCH), " "), F.lit(" "))
    return F.size(F.split(F.btrim(F.regexp_substr(rest, F.concat(F.lit("^("), pattern, F.lit(") ")))), " "))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _detections(line: Column, held: Column) -> Column:
    """Places of all rules in a text that holds the keywords ``held``, outermost and foremost first."""
    rules = F.from_json(F.lit(json.dumps(signatures())), RULE)

    def places(rule: Column, words: Column) -> Column:
        return F.transform(
            _places(line, rule["pattern"]),
            lambda start: F.struct(
                start.alias("start"), (-(start + _matched_words(words, start, rule["pattern"]))).alias("minus_end"),
                rule["priority"].alias("priority"), rule["label"].alias("label"), rule["sure"].alias("sure"),
            ),
        )

    tried = F.filter(rules, lambda r: F.arrays_overlap(held, r["keywords"]))
    return F.array_sort(_let(F.split(F.btrim(line), " "), lambda words: F.flatten(F.transform(tried, lambda r: places(r, words)))))


def _settled(detections: Column) -> Column:
    """Labels and greatest certainty of the detections that none before them contains.

    A containing detection always comes earlier in the order, so it is enough to keep the
    farthest end seen for each priority.
    """
    levels = range(len(SURE))
    start = F.struct(
        *[F.lit(0).alias(f"end{p}") for p in levels], F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("sure")
    )

    def step(seen: Column, d: Column) -> Column:
        end = -d["minus_end"]
        inside = F.lit(False)
        for p in levels:
            inside = inside | ((d["priority"] >= p) & (seen[f"end{p}"] >= end))
        return F.struct(
            *[F.when(d["priority"] == p, F.greatest(seen[f"end{p}"], end)).otherwise(seen[f"end{p}"]).alias(f"end{p}") for p in levels],
            F.when(inside, seen["labels"]).otherwise(F.array_union(seen["labels"], F.array(d["label"]))).alias("labels"),
            F.when(inside, seen["sure"]).otherwise(F.greatest(seen["sure"], d["sure"])).alias("sure"),
        )

    return F.aggregate(detections, start, step)


def scan(docs: DataFrame) -> DataFrame:
    """Licences that each document names.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``; ``n_words``; ``n_base``, the places
    of the base phrases, with ``first_word`` and ``last_word``, the smallest and largest word
    number where one starts (null without one); ``base_labels`` and ``labels``, the latter with
    the labels of all rules, each distinct, sorted and joined by commas; and ``score``, how sure
    the surest detection is, 0 without one. A null text counts as empty. Every row is judged by
    itself, so repeated rows give repeated results; other columns are ignored.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", capitals, capitals.lower())
    line = F.concat(F.lit(" "), F.btrim(F.regexp_replace(lowered, BETWEEN, " ")), F.lit(" "))
    empty = F.struct(F.array().cast("array<struct<start:int,label:string>>").alias("base"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("sure"))

    def places(text: Column, phrase: str, label: str) -> Column:
        return F.transform(_places(text, phrase), lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))

    def found(text: Column, held: Column) -> Column:
        base = F.flatten(F.array(*[places(text, phrase, label) for phrase, label in BASE_PHRASES]))
        return _let(_settled(_detections(text, held)), lambda s: F.struct(base.alias("base"), s["labels"].alias("labels"), s["sure"].alias("sure")))

    known = {word for rule in signatures() for word in rule["keywords"]}.union(*[keywords(phrase) for phrase, _ in BASE_PHRASES])
    every = F.array(*map(F.lit, sorted(known)))

    def judge(words: Column) -> Column:
        held = F.array_intersect(words, every)
        return F.struct(
            F.coalesce(F.size(words), F.lit(0)).cast("long").alias("n_words"),
            _let(held, lambda h: F.when(F.size(h) > 0, _let(line, lambda text: found(text, h))).otherwise(empty)).alias("found"),
        )

    words = F.array_remove(F.split(F.lower("text"), BETWEEN), "")
    judged = docs.select("doc_id", _let(words, judge).alias("judged")).select("doc_id", "judged.*")
    base = F.col("found.base")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return judged.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"), F.array_max(base["start"]).cast("long").alias("last_word"),
        joined(base["label"]).alias("base_labels"), joined(F.concat(base["label"], F.col("found.labels"))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.col("found.sure")).alias("score"),
    )
