"""Small test corpora covering edge cases. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.local_rows import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "key row result digest lines words size start label pivot chunks score kept a.b".split()

_SYLLABLES = {
    "aa": "ta re mi no su ka lo ve an ti or el".split(),
    "bb": "sch ung ei ber ge keit au ö pf tz ie en".split(),
    "cc": "по на ст ова ли ет ко ра ни то же ду".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "12345 !!! ###",
    "Tabs\tand\r\nline ends\r\n\r\n",
    "nul\x00 and\x1cseparators\x85and\xa0hard spaces",
    "東京 😀😀 Zhé İstanbul ẞ",
    "it's we'll they've <|endoftext|> '''ll   \n  x",
    "x" * 70_000,
    "again " * 20_000,
]


def generate_prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of random synthetic words."""
    syllables = _SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with unusual and long texts, nulls in every column, duplicates and a reused ID."""
    rng = random.Random(5)
    rows = [(n, text, "aa", f"s{n % 3}") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + n, generate_prose(rng, 80), "aa", f"s{n % 3}") for n in range(12)]
    rows += [
        (2**62 + 1, generate_prose(rng, 40_000), None, None),
        (-7, generate_prose(rng, 60), "", ""),
    ]
    rows += [(None, generate_prose(rng, 70), "aa", "s1"), (None, None, None, None)]
    return [*rows, rows[12], rows[12], (101, generate_prose(rng, 90), "aa", "s2")]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")
