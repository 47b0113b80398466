"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key whole_row document spans anchor anchors shard place start end count n n_words words lines votes kept "
    "kept_text kept_bytes held_out step block node root digest piece length offset sequence_id token rule score rank"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a random word sequence that other seeds are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random edits to ``text``, each deleting a word or replacing it with one or two new words."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_text(
            rng.getrandbits(32), rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Build rows with nulls, blanks, duplicates, shared passages, duplicate and null ids, and periodic and long texts."""
    shared_passage = generate_text(1, 70)
    duplicate_text = generate_text(2, 90)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "one",
        "two words",
        "TWO\nwords",
        "\0\0 no\u00a0break\x1c 漢字 🙂 a▁b",
    ]
    texts += [
        duplicate_text,
        duplicate_text,
        duplicate_text.replace(" ", " \n"),
        apply_random_edits(duplicate_text, 3, 1),
        apply_random_edits(duplicate_text, 4, 9),
    ]
    texts += [
        f"{generate_text(10 + n, 5 * n)} {shared_passage} {generate_text(30 + n, 30 - 5 * n)}"
        for n in range(7)
    ]
    texts += [
        f"{generate_text(5, 50)}\n{generate_text(6, 9)}\n{generate_text(5, 50)}\n\n\n",
        "ab " * 700,
        "z" * 1500,
        "é" * 101,
        "y" * 200,
    ]
    texts += [f"{generate_text(7, 12_000)} {shared_passage}", generate_text(8, 40)]
    rows = [(3 * index - 4, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(9, 40)),
        (None, f"{shared_passage} {generate_text(50, 20)}"),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Rows, lang: list[str | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame from ``rows``, with extra columns to expose column name conflicts."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    docs_df = spark.createDataFrame(
        pa.table(columns | {"lang": pa.array(lang or [None] * len(rows), pa.string())})
    )
    return docs_df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def generate_templated_page(seed: int) -> str:
    """Generate a synthetic page from a 72-word template in which every sixth word takes one of four values."""
    rng = random.Random(seed)
    return " ".join(
        f"w{position}" + (rng.choice("abcd") if position % 6 == 3 else "")
        for position in range(72)
    )
