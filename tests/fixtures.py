"""Small feeds built by the tests, with odd rows on purpose.

All post texts, names and locations here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.tables import MESSAGES_SCHEMA, WORD_LIST_SCHEMA

START = dt.datetime(2026, 3, 2, 0, 0, 0)


def post(id_str, text, location=None, lang="en", screen_name="someone", **extra):
    doc = {"id_str": id_str, "created_at": "2024-01-01 00:00:01", "text": text, "lang": lang,
           "user": {"location": location, "name": "a", "screen_name": screen_name}}
    doc.update(extra)
    return json.dumps(doc, ensure_ascii=False)


# Six golden posts: punctuation, a repeated typo, emoji and accents, a
# mention and an entity, a newline and a link, an empty text.
GOLDEN_VALUES = [
    post("1", "Stay home, stay SAFE! #COVID-19", "London"),
    post("2", "stay hom hom \U0001F637 café", "London"),
    post("3", "@bob you idiot, idiots &amp; a clown", "london"),
    post("4", "safe\nhome https://t.co/Ab1 2020", ""),
    post("5", "saef\U0001F637 straße 你好 don't", None),
    post("6", "", "Paris"),
]

GOLDEN_DICTIONARY = "a cafe clown covid ham him ho home hop hot idiot safe stay whom you".split()
GOLDEN_LEXICON = ["", "idiot", "clown ", "scum"]


def messages(spark: SparkSession, values, copies=(), start_id=1) -> DataFrame:
    """A feed: one row per value, plus exact copies of the rows in ``copies``."""
    rows = []
    for i, v in enumerate(values):
        mid = start_id + i
        row = (mid, mid % 8, START + dt.timedelta(minutes=mid), v)
        rows.append(row)
        if i in copies:
            rows.append(row)
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def word_list(spark: SparkSession, entries) -> DataFrame:
    return spark.createDataFrame([(i + 1, e) for i, e in enumerate(entries)], WORD_LIST_SCHEMA)
