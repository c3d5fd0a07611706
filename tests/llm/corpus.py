"""Small test corpora. All texts are synthetic, and some are intentionally corrupted."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradedesk.llm.tables import SCHEMAS
from gradedesk.sources.tables import table_path
from tests.support import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ß".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two Words ",
    "one  two\n\nthree  ",
    "It's they'LL we've 'd ''s 12'500.5",
    "ÉCOLE Straße İstanbul \u212a Привет мир 你好 😀 e\u0301",
    "no\u00a0break \u2003 em \x85 next \x1c sep \u3000 \x00 nul",
    "<|endoftext|> stays text",
    "same line\nsame line\n \n \nsame line\r\nother",
    "a b c d e a b c d e a b c d e f",
    "x" * 5001,
    " " * 3000 + "end",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row rank count counts bucket band copy identity fingerprint piece lane host shape id tokens".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_rng = random.Random(int(30_000 ** rng.random()))
        return "".join(word_rng.choices(_SYLLABLES, k=word_rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 2, 1))[0]
        for _ in range(num_words)
    ).strip()


def generate_edge_case_documents(
    num_regular_docs: int = 40,
) -> list[tuple[int, str | None]]:
    """Generate edge-case documents, regular documents and one very long document, each with a unique id."""
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(n, 5 + 11 * n) for n in range(num_regular_docs)),
                generate_prose(-1, 30_000),
            ]
        )
    )


def split_words(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    """Split `text` into words, lowercasing ASCII letters only."""
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`, plus one with a dot in its name."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` tuples, with extra columns to expose name conflicts."""
    return add_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet. Missing trailing values are null, and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)
