"""Helpers for small test corpora. All texts, insults and credentials are synthetic."""

import random

import duckdb
from pyspark.sql.functions import lit

from tests.support import assert_same_rows
from tillsight.catalogue import get_reference_sql
from tillsight.sources.literals import create_local_dataframe

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "th ing er sh wh and ly st ble ea".split(),
    "south": "ción ña que ado ll os mi rr ue ja".split(),
    "east": "sch ung keit ü ver lich tz ein ö pf".split(),
}


def generate_text(seed, num_words: int, language: str = "north") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    syllable_counts = rng.choices((1, 2, 3, 4), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=count)) for count in syllable_counts
    )


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"new{rng.randrange(50)}"
        words[position : position + 1] = rng.choice(
            ([new_word], [new_word, words[position]], [])
        )
    return " ".join(words)


def create_texts_df(spark, texts, schema: str = TEXT_SCHEMA):
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), schema)


def with_conflicting_columns(df, *column_names: str):
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.withColumns({name: lit("other") for name in (*column_names, "with.dot")})


def collect_by_id(df, id_column: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def edit_distance(pattern, text, match_substring: bool = False) -> int:
    """Compute the Levenshtein distance (Wagner-Fischer) to the text or its closest substring."""
    row = [0 if match_substring else j for j in range(len(text) + 1)]
    for i, symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def assert_job_matches_sql(spark, job, data_dir: str, table: str) -> None:
    """Assert that a job's output matches its reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(get_reference_sql(job))
        actual_df = job(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())
