"""Small test corpora. All text is synthetic, including the deliberately malformed samples."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.operators.frames import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row lot size group words seed at count weight node class owner text_key text_hash id_hash good repeats target "
    "epochs shard slot score items spans cell marks measured labels pattern action fact_doc_id _rank _block a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "?! 12",
    "Ünï ÇÖDÉ 漢字 🙂\xa0joined\x00 İ",
    "x" * 100_000,
]


def generate_text(rng: Random, word_count: int, alphabet: str = "aeinrstlou") -> str:
    """Generate `word_count` words of random letters from `alphabet`."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(word_count)
    )


def replace_random_words(rng: Random, text: str, edit_count: int) -> str:
    """Return `text` with `edit_count` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Sequence[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns in the `extra_schema` DDL string."""
    return create_local_df(
        spark,
        list(rows),
        f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}",
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows for the edge-case texts, a duplicated row, and two rows with null IDs."""
    duplicate_row = (first_id - 1, "the same row comes twice here")
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (None, "this one has no id"),
        (None, "nor has this"),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
