"""Synthetic texts and tables, and reference implementations of shared operator logic."""

import random
from collections import Counter

import regex

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic edge cases: null, blank, punctuation-only, non-Latin and repetitive texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t ",
    "a",
    "!!! ???",
    "nul\x00inside and\x1cseparators\x85too",
    "It's  we'll\n\nthey'RE   12345 x\u00a0y\u2003 z \u3000 end  ",
    "Straße İstanbul ΟΔΟΣ e\u0301 J\u030c ǅ “quoted”—dash",
    "日本語のテキスト 😀😀 🧑‍🚀 ▁marked▁words",
    "<|endoftext|> and <|startoftext|>",
    "ab" * 700,
    " " * 300 + "x",
]

# Synthetic toxic vocabulary: two standalone words and one stem with several suffixes.
INSULTS = [
    "zwork",
    "yexxy",
    *(f"wyzqu{suffix}" for suffix in ("a", "en", "ito", "eux", "ung")),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key node bucket doc variant spans class_id judged outcome count block".split()
)


def prose(seed, n_words):
    """Generate random words, with almost no vocabulary overlap between seeds."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoprstuvéñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2 + n_words // 100):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


def table(spark, rows, schema=DOCS_SCHEMA, partitions=3):
    names = [field.split()[0] for field in regex.split(r",(?![^<]*>)", schema)]
    return make_df(spark, [dict(zip(names, row)) for row in rows], schema).repartition(
        partitions
    )


def documents(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


def collect_multiset(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def reference_words(text, symbols=False):
    normalized = (text or "").lower().replace("\x00", " ")
    return (
        normalized.split()
        if symbols
        else regex.findall(r"[\p{L}\p{M}\p{N}]+", normalized)
    )


def reference_shingles(text, symbols=False):
    words = reference_words(text, symbols)
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
