"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

from tests.builders import make_df

# Made-up insults.
INSULTS = ["blorgwit", "snarfhead", "gronk"]
_SYLLABLES = "ta ri mo ne lu ka se vi po du".split()


def generate_text(seed, num_words=60):
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_toxic_text(seed, num_words=60):
    """Return the output of `generate_text` with three words replaced by insults."""
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for position in rng.sample(range(num_words), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def create_docs_df(spark, rows):
    return make_df(spark, list(rows), doc_id="bigint", text="string")


def create_pages_df(spark, rows):
    return make_df(spark, list(rows), page_id="bigint", url="string", html="string")


def create_df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted by `repr` so that the ordering is null-safe."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)
