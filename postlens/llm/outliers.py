"""Reject documents whose text statistics are outliers, in DataFrame functions only.

For each language and source, the minimum-covariance-determinant estimate gives a centre
and a covariance that outliers do not sway: starting from medians, the three quarters of
documents nearest to the centre are chosen again and again, and centre and covariance are
taken of those. A document far from its group's centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import checkpoint
from postlens.llm.mixing import WHITE_SPACE
from postlens.sources.tables import fits

#: Transformed statistics, each with the least spread it is taken to have. Most texts have no
#: symbols and no repeated lines at all, which would leave those without any spread. The least
#: spreads of shares are small enough for each share alone to put a text beyond ``FARTHEST``.
FEATURES = {"length": 0.3, "word_length": 0.05, "symbols": 0.05, "lines": 0.12, "repeats": 0.1}
NAMES = list(FEATURES)
#: Share of a group that the estimate rests on, and how often that share is chosen anew.
CORE, STEPS = 0.75, 3
#: Smaller groups are judged by their whole language; a language with fewer than a fifth of that rejects nothing.
LEAST_GROUP = 200
#: Most groups whose estimates are broadcast; then no group's documents meet in one task.
MOST_BROADCAST = 100_000
#: Largest squared distance kept: five normal variables exceed it once in a million times.
FARTHEST = 36.5


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text."""

    def counted(bits: Column) -> Column:
        # A window's hash, with its place in the lowest bits, so that sorting brings equals together.
        window = lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
        placed = F.transform(words, lambda w, i: F.call_function("shiftleft", window(w, i), bits) + i)
        return _let(F.sort_array(F.slice(placed, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))), lambda s: places(s, bits))

    def places(s: Column, bits: Column) -> Column:
        differs = lambda x, i: F.call_function("shiftrightunsigned", x.bitwiseXOR(F.get(s, i + 1)), bits)
        equal = F.filter(F.transform(s, lambda x, i: F.when(differs(x, i) == 0, i)), lambda i: i.isNotNull())
        both = F.array_distinct(F.concat(equal, F.transform(equal, lambda i: i + 1)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return _let(F.sort_array(F.transform(both, lambda i: s[i].bitwiseAND(mask))), covered)

    def covered(at: Column) -> Column:
        # Each window adds the words up to the next one, three at most.
        return F.aggregate(
            F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)).cast("long")), F.lit(0).cast("long"), lambda a, x: a + x
        )

    return _let(F.length(F.bin(F.size(words).cast("long"))), counted)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every document's whole text.

    Returns ``doc_id``, ``lang``, ``source`` and, as longs: ``n_words`` between white space;
    ``word_chars``, the characters in them; ``n_symbols``, the characters ``#*$%&|<>``;
    ``n_lines`` with a word and ``n_dup_lines``, those equal to an earlier one; and
    ``n_repeat_words``, the words in three-word windows found twice or more. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    def of_lines(found: Column) -> Column:
        return F.struct(F.size(found).cast("long").alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))

    counted = docs.select(
        "doc_id", "lang", "source", _let(F.array_remove(F.split(text, WHITE_SPACE), ""), of_words).alias("words"),
        _let(lines, of_lines).alias("lines"), (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
    )
    return counted.select("doc_id", "lang", "source", "words.*", "n_symbols", "lines.*")


def _features(rows: DataFrame) -> DataFrame:
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return rows.withColumns({
        "length": F.log1p("n_words"), "word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "symbols": share("n_symbols", "word_chars"), "lines": share("n_dup_lines", "n_lines"), "repeats": share("n_repeat_words", "n_words"),
    })


def _shared(groups: DataFrame, few: bool) -> DataFrame:
    """Rows of groups, ready to be joined to documents."""
    return F.broadcast(groups) if few else groups


def _with_distance(rows: DataFrame, estimates: DataFrame, few: bool) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance to the group's centre.

    ``estimates`` has the covariance's Cholesky factor; solving with it row by row gives
    independent coordinates of unit spread.
    """
    rows = rows.join(_shared(estimates, few), "group")
    for i, name in enumerate(NAMES):
        known = sum((F.col(f"f{i}{j}") * F.col(f"y{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"y{i}", (F.col(name) - F.col(f"m{i}") - known) / F.col(f"f{i}{i}"))
    return rows.withColumn("distance", sum(F.col(f"y{i}") ** 2 for i in range(len(NAMES))))


def _factored(estimates: DataFrame) -> DataFrame:
    """The Cholesky factor ``f`` of each group's covariance ``c``, the least spread added."""
    for i in range(len(NAMES)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"f{i}{k}") * F.col(f"f{j}{k}") for k in range(j)), F.lit(0.0))
            least = FEATURES[NAMES[i]] ** 2
            estimates = estimates.withColumn(f"f{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least) if i == j else rest / F.col(f"f{j}{j}"))
    return estimates.select("group", *[f"m{i}" for i in range(len(NAMES))], *[f"f{i}{j}" for i in range(len(NAMES)) for j in range(i + 1)])


def covariance_estimates(rows: DataFrame, few: bool) -> DataFrame:
    """Centre and factored covariance of each ``group`` of ``rows`` with the features; ``few`` groups can be broadcast."""
    d = range(len(NAMES))
    middle = rows.groupBy("group").agg(*[F.percentile_approx(n, [0.16, 0.5, 0.84], 1000).alias(f"q{i}") for i, n in enumerate(NAMES)])
    estimates = middle.select(
        "group", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in d],
        *[(((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 2) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in d for j in range(i + 1)],
    )
    for _ in range(STEPS):
        near = _with_distance(rows, checkpoint(_factored(estimates)), few)
        limits = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = near.join(_shared(limits, few), "group").where("distance <= limit").groupBy("group")
        estimates = core.agg(
            *[F.avg(n).alias(f"m{i}") for i, n in enumerate(NAMES)],
            # The core of a normal sample spreads less than the whole by about this factor.
            *[(F.covar_pop(NAMES[i], NAMES[j]) * 1.6).alias(f"c{i}{j}") for i in d for j in range(i + 1)],
        )
    return checkpoint(_factored(estimates))


def judge(docs: DataFrame) -> DataFrame:
    """Statistics of every document and whether it is kept.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. Returns ``doc_id``, the counts of
    ``text_statistics``, ``base_failed`` (fewer than 50 words, or over half of them repeated),
    ``kept`` and ``distance`` (squared, from the centre of its language and source). Null
    languages and sources form groups of their own, and small groups are judged by all documents of their
    language. Texts that fail the base rules don't take part in the estimates. Repeated rows are judged alike; other columns
    are ignored.
    """
    counts = text_statistics(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    language, source = (F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in ("lang", "source"))
    rows = checkpoint(_features(counts).withColumns({"base_failed": failed, "language": language, "key": F.concat(language, F.lit("\x1f"), source)}))
    passed = rows.where("not base_failed")
    sizes = passed.groupBy("language", "key").count()
    languages = sizes.groupBy("language").agg(F.sum("count").alias("size"))
    large = F.col("count") >= LEAST_GROUP
    groups = checkpoint(sizes.join(languages, "language").select(
        "key", F.when(large, F.col("key")).otherwise(F.col("language")).alias("group"), F.when(large, F.col("count")).otherwise(F.col("size")).alias("size")
    ))
    # A document takes part in its own group's estimate, and in its language's where a small group needs that.
    few = fits(groups, MOST_BROADCAST)
    members = passed.withColumn("group", F.explode(F.array("key", "language")))
    members = members.join(_shared(groups.select("group").distinct(), few), "group", "left_semi")
    estimates = covariance_estimates(members, few)
    far = _with_distance(passed.join(_shared(groups, few), "key"), estimates, few).withColumn("kept", (F.col("distance") <= FARTHEST) | (F.col("size") < LEAST_GROUP / 5))
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    out = rows.where("base_failed").select(*shown, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return far.select(*shown, "kept", "distance").unionAll(out)
