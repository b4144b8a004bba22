"""Small test corpora. All texts, addresses and numbers in them are synthetic."""

import random
from collections import Counter

import pyarrow as pa

# The operators' internal column names, added to every input to expose name collisions.
CLASHING_COLUMNS = (
    "row node group size place count digest terms spans ids kept rank score host site words "
    "blocks row_hash component bucket turn"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        "".join("aeilmnorst"[int(digit)] for digit in str(n)) for n in word_ids
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Two Words"),
    (5, "two\nwords"),
    (6, generate_text(6, 60_000)),
    (7, "x" * 100_000),
    (8, generate_text(8, 80)),
    (8, generate_text(8, 80)),
    (None, generate_text(9, 80)),
    (-10, "Größe É\u212a İ 😀\u00a0\u3000 \0 <|endoftext|> it's"),
]


def table(spark, rows, **column_types):
    """Create a three-partition DataFrame with the given Arrow types, plus ``CLASHING_COLUMNS``."""
    columns = {
        name: pa.array([row[i] for row in rows], arrow_type)
        for i, (name, arrow_type) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table(columns | extra_columns | columns)
    ).repartition(3)


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text[, lang, source]) tuples; omitted fields are null."""
    padded_rows = [(*row, None, None) for row in rows]
    string_type = pa.string()
    return table(
        spark,
        padded_rows,
        doc_id=pa.int64(),
        text=string_type,
        lang=string_type,
        source=string_type,
    )


def collect_row_counts(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
