"""Odd messages and tokens. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from postlens.functions.text import is_printable_ascii
from postlens.operators.posts import archive_field_lookup, parse_posts, quarantine_bad_messages
from postlens.sources.tables import MESSAGES_SCHEMA

VALUES = {
    '{"text":"ok","user":{"location":"Here"}}': ("ok", "Here", False),
    ' {"text":"ok"} ': ("ok", None, False),
    '{"text":1,"user":{"location":{"a":1}}}': (None, None, False),
    '{"text":"t","user":"x"}': ("t", None, False),
    '{"limit":{"track":5}}': (None, None, False),
    None: (None, None, True),
    "": (None, None, True),
    "  ": (None, None, True),
    "null": (None, None, True),
    "[1]": (None, None, True),
    '{"text":"a"': (None, None, True),
    '{"text":"a"} trailing': (None, None, True),
    '{"text":"a"}{"text":"b"}': (None, None, True),
    '{"text":"a"},{"text":"b"}': (None, None, True),
    "{'text':'x'}": (None, None, True),
    '{"text":"a"}] junk': (None, None, True),
    '{"text":"a"}],[{"text":"b"}': (None, None, True),
    '{"text":"a"},"x":{"b":1}': (None, None, True),
    '{"text":"a","lang":"en"} junk': (None, None, True),
    '{"text":"a","n":NaN}': (None, None, True),
    '{"text":"a","n":[1,{"b":Infinity}]}': (None, None, True),
    '[{"text":"a"}]': (None, None, True),
    '"text"': (None, None, True),
    "{}": (None, None, False),
    '{"text":"t","user":{"a":1,"a":2,"location":"L"}}': ("t", "L", False),
    '{"text":"t","user":[1]}': ("t", None, False),
    '{"text":"t","user":null,"lang":{"a":1,"a":2}}': ("t", None, False),
    '{"text":{"a":1,"a":2},"user":{"location":"L"}}': (None, "L", False),
}


def test_only_complete_objects_and_strings_are_read(spark):
    messages = spark.createDataFrame([(i, 0, None, v) for i, v in enumerate(VALUES)], MESSAGES_SCHEMA)
    posts = {r.message_id: (r.text, r.location, r.corrupt) for r in parse_posts(messages).collect()}
    assert posts == dict(enumerate(VALUES.values()))
    bad = {r.message_id for r in quarantine_bad_messages(messages).collect()}
    assert bad == {i for i, (_, _, corrupt) in posts.items() if corrupt}
    for path, place in (("text", 0), ("user.location", 1)):
        found = {r.message_id: r.field for r in archive_field_lookup(messages, path).collect()}
        assert found == {i: row[place] for i, row in posts.items()}


@pytest.mark.parametrize("end", ["\x85", "\u2028", "\u2029", "\n"])
def test_printable_ascii_covers_the_last_character(spark, end):
    words = spark.createDataFrame([("abc",), ("abc" + end,)], "word string")
    assert [r[0] for r in words.select(is_printable_ascii(F.col("word"))).collect()] == [True, False]
