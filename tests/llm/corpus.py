"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from random import Random

import pyarrow as pa

from tests.rows import records

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
_SYLLABLES = ["ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "ß", "ya", "do", "pe"]
VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]

# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = dict.fromkeys(
    [
        "row",
        "salt",
        "block",
        "bucket",
        "node",
        "kept",
        "count",
        "id_hash",
        "n_words",
        "a.b`c",
    ],
    7,
)


def generate_text(rng, num_words):
    """Generate sentences with Zipf-distributed word frequencies, as in natural language."""
    words = rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(rng, text, num_edits):
    """Replace ``num_edits`` randomly chosen words with out-of-vocabulary words."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcode ǅ İ ΟΔΟΣ e\u0301 😀 日本語\u00a0no\u2003break\u0085\x00\x1f",
    "a line\n\na line\n \n \na line\r\nA line\n",
    "#*$%&|<> <|endoftext|> it's  <|startoftext|>x </w> 12.5",
    "la " * 3_000,
    "x" * 100_000,
    generate_text(Random(0), 220_000),
]


def documents(spark, rows, **extra_columns):
    """Build a DataFrame from (doc_id, text, lang, source) tuples; trailing fields are optional."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name, value in extra_columns.items():
        table = table.append_column(
            name, pa.array([value] * table.num_rows, pa.int64())
        )
    return spark.createDataFrame(table)


def collect_by_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = records(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
