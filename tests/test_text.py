"""Character rules of the tokenizer and the normalizer."""

from postlens.functions import text as T
from postlens.operators.tokens import fold_accents, keep_ascii_tokens, normalize_tokens, strip_emoji


def _words(spark, words):
    return spark.createDataFrame([(i, w) for i, w in enumerate(words)], "message_id BIGINT, word STRING")


def test_fold_accents(spark):
    words = ["café", "café", "straße", "smørrebrød", "łódź", "ŁÓDŹ", "ǅ", "ñandú", "Ωmega", "ﬁ"]
    got = [r.word for r in fold_accents(_words(spark, words)).orderBy("message_id").collect()]
    assert got == ["cafe", "cafe", "straße", "smørrebrød", "lodz", "LODZ", "ǅ", "nandu", "Ωmega", "ﬁ"]


def test_strip_emoji_keeps_other_symbols(spark):
    words = ["hom\U0001F637", "\U0001F44D\U0001F3FD", "1️⃣", "a‍b", "™", "\U0001F1EB\U0001F1F7x"]
    got = [r.word for r in strip_emoji(_words(spark, words)).orderBy("message_id").collect()]
    assert got == ["hom", "", "1", "ab", "™", "x"]


def test_keep_ascii_and_normalize(spark):
    words = ["@name", "<3", "café", "no break", "zero​width", "\x01ctl", "İstanbul", "saef\U0001F637"]
    kept = [r.word for r in keep_ascii_tokens(_words(spark, words)).orderBy("message_id").collect()]
    assert kept == ["@name", "<3"]
    norm = [r.word for r in normalize_tokens(_words(spark, words)).orderBy("message_id").collect()]
    assert norm == ["@name", "<3", "cafe", "ctl", "istanbul", "saef"]


def test_fold_map_is_built_from_a_rule():
    assert len(T.ACCENT_SOURCE) == len(T.ACCENT_TARGET) > 400
    assert set(T.ACCENT_TARGET) <= set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
