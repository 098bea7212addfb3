"""Small test corpora and related helpers. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, label int"

# Names that the operators use for their own output or intermediate columns.
CLASHING_NAMES = (
    "row row_key text_id size count kept keep score label summary ids pool lines site removed "
    "host path rule shape template is_bad vector shard block rank strength share place _salt"
).split()


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


LONG_TEXT = random_text(1, 200_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "b"),
    (3, " \t\r\n\v\f", "en", None),
    (4, "One two", "en", "c"),
    (5, "ONE\ttwo\n", "de", ""),
    (6, "Onetwo", None, None),
    (7, "Été à\N{NO-BREAK SPACE}la 東京 🎵 \0 ▁ <|endoftext|> it's", "fr", "d"),
    (8, "12 34 !?", "en", "e"),
    (9, LONG_TEXT, "en", "a"),
    (10, LONG_TEXT + " end", "en", "b"),
    *[(11, "a repeated row", "en", "a")] * 3,
    (11, "another text under the same id", "en", "a"),
    (None, "a repeated row", "en", "a"),
    (None, None, None, None),
    (-(2**63), "One two", "en", "a"),
    (2**63 - 1, "One two", "en", "a"),
]


def make_documents_df(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text`, `lang` and `source`; omitted fields are null."""
    return make_df(rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("clash")))


def make_edge_case_documents(*extra_rows: tuple) -> DataFrame:
    return with_clashing_columns(make_documents_df([*EDGE_CASE_ROWS, *extra_rows]))


def distinct_documents(rows: Iterable[tuple]) -> set[tuple[int | None, str]]:
    return {(doc_id, text or "") for doc_id, text, *_ in rows}


def id_sort_key(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
