"""Normalize the flat table into a star schema with hashed surrogate keys, and denormalize it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count

from tagcrate.functions.tags import surrogate_key
from tagcrate.functions.text import is_blank
from tagcrate.plans.joins import lookup_join, needs_shuffle, salted_lookup_join
from tagcrate.plans.staging import materialize, run_concurrently, write_table
from tagcrate.schema import ALBUM_KEY

SONGS = "songs"
UNIT_SEPARATOR = "\x1f"


@dataclass(frozen=True)
class Dimension:
    """A column extracted into the id table `dataset`, keyed by a hash of `key_columns`."""

    dataset: str
    column: str
    key_columns: tuple[str, ...]
    separator: str = ""

    @property
    def name_column(self) -> str:
        return self.column.upper()

    @property
    def id_column(self) -> str:
        return f"{self.name_column}_ID"

    def key(self) -> Column:
        """Return the surrogate key expression, which is null if any key column is null."""
        return surrogate_key(self.key_columns, self.separator)

    def collision_free(self) -> "Dimension":
        """Return a copy whose keys use a separator to distinguish (`AB`, `C`) from (`A`, `BC`)."""
        return replace(self, separator=UNIT_SEPARATOR)


ALBUMS = Dimension("albums", "album", ALBUM_KEY)
ARTISTS = Dimension("artists", "artist", ("artist",))
GENRES = Dimension("genres", "genre", ("genre",))
DIMENSIONS = (ALBUMS, ARTISTS, GENRES)


def build_id_table(
    flat_df: DataFrame, dimension: Dimension, *, skip_blank: bool = False
) -> DataFrame:
    """Return the distinct (id, name) pairs of rows with a non-null name.

    A name whose other key columns are null is kept with a null id. Set `skip_blank` to drop all
    rows with a null or blank key column instead.
    """
    filtered = flat_df.where(col(dimension.column).isNotNull())
    if skip_blank:
        filtered = filtered.where(
            reduce(and_, (~is_blank(name) for name in dimension.key_columns))
        )
    # Deduplicate first, so the hash is computed once per name instead of once per row.
    names = filtered.select(
        *dict.fromkeys([*dimension.key_columns, dimension.column])
    ).distinct()
    pairs = names.select(
        dimension.key().alias(dimension.id_column),
        col(dimension.column).alias(dimension.name_column),
    )
    # Distinct keys can only produce duplicate pairs with two or more key columns besides the name.
    return pairs.distinct() if len(names.columns) > 2 else pairs


def normalize(
    flat_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Build the song table by replacing names with ids. Ids are hashes, so no join is needed."""
    ids = {dimension.id_column: dimension.key() for dimension in dimensions}
    return flat_df.withColumns(ids).drop(
        *(dimension.column for dimension in dimensions)
    )


def star_schema(
    flat_df: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    names: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the id tables and the song table, keyed by dataset name.

    Id tables are built from `names` if given: any smaller table with all key columns of `flat_df`.
    """
    names = flat_df if names is None else names
    tables = {
        dimension.dataset: build_id_table(names, dimension) for dimension in dimensions
    }
    return {**tables, SONGS: normalize(flat_df, dimensions)}


def materialize_distinct_names(flat_df: DataFrame) -> DataFrame:
    """Materialize the distinct name combinations, so all id tables can be built from one scan."""
    return materialize(
        flat_df.select(*(dimension.column for dimension in DIMENSIONS)).distinct()
    )


def write_star_schema(flat_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write each table of the star schema under `folder` and return the written tables."""
    spark = flat_df.sparkSession

    def write_dataset(dataset: str, table: DataFrame) -> tuple[str, DataFrame]:
        return dataset, write_table(table, f"{folder}/{dataset}")

    def write_id_tables() -> list[tuple[str, DataFrame]]:
        names = materialize_distinct_names(flat_df)
        return run_concurrently(
            spark,
            lambda d: write_dataset(d.dataset, build_id_table(names, d)),
            DIMENSIONS,
        )

    jobs = [write_id_tables, lambda: write_dataset(SONGS, normalize(flat_df))]
    id_tables, songs = run_concurrently(spark, lambda job: job(), jobs)
    return dict([*id_tables, songs])


def replace_by_hash(
    rows: DataFrame, id_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace each dimension's name with its id, joining on the hashed key; null if unmatched.

    If an id maps to several names, the row is repeated once per name.
    """
    join_keys = {dimension: f"_{dimension.id_column}" for dimension in id_tables}
    joined = keyed = rows.withColumns(
        {key: dimension.key() for dimension, key in join_keys.items()}
    )
    for dimension, id_table in id_tables.items():
        lookup_df = id_table.select(
            dimension.id_column, col(dimension.id_column).alias(join_keys[dimension])
        )
        joined = salted_lookup_join(
            joined, lookup_df, [join_keys[dimension]], keys_like=keyed
        )
    return joined.drop(
        *join_keys.values(), *(dimension.column for dimension in id_tables)
    )


def replace_by_value(
    rows: DataFrame, id_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace each dimension's name with its id, joining on the name; null if unmatched.

    If a name maps to several ids, as album titles can, the row is repeated once per id.
    """
    joined = rows
    for dimension, id_table in id_tables.items():
        joined = salted_lookup_join(
            joined, id_table, [dimension.name_column], keys_like=rows
        )
    return joined.drop(*(dimension.column for dimension in id_tables))


def denormalize(rows: DataFrame, *id_tables: DataFrame) -> DataFrame:
    """Replace ids with names, joining each id table on its single column ending in `_ID`.

    `rows` is shuffled at most once. If several tables are too large to broadcast, they are first
    combined into one lookup table. That requires another scan of `rows`, so it must be
    deterministic.
    """
    lookups = [(table, [_id_column(table)]) for table in id_tables]
    large_indices = [i for i, table in enumerate(id_tables) if needs_shuffle(table)]
    if len(large_indices) > 1 and needs_shuffle(rows):
        to_combine = slice(large_indices[0], large_indices[-1] + 1)
        lookups[to_combine] = [_combine_id_tables(rows, id_tables[to_combine])]

    joined = rows
    for table, id_columns in lookups:
        # Join composite keys null-safely, so one null id does not lose the names of the others.
        joined = salted_lookup_join(
            joined, table, id_columns, null_safe=len(id_columns) > 1, keys_like=rows
        ).drop(*id_columns)
    return joined


def _combine_id_tables(
    rows: DataFrame, id_tables: Sequence[DataFrame]
) -> tuple[DataFrame, list[str]]:
    """Return a lookup table of names for each id combination in `rows`, and its id columns."""
    id_columns = [_id_column(table) for table in id_tables]
    combinations = rows.select(*id_columns).distinct()
    for table, id_column in zip(id_tables, id_columns):
        combinations = lookup_join(combinations, table, [id_column])
    return combinations, id_columns


def _id_column(table: DataFrame) -> str:
    id_columns = [name for name in table.columns if name.upper().endswith("_ID")]
    if len(id_columns) != 1:
        raise ValueError(
            f"an id table needs exactly one _ID column, not {table.columns}"
        )
    return id_columns[0]


def find_key_collisions(flat_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return natural keys that share an id, with the key count, row count and a `safe_id`."""
    id_column = dimension.id_column
    keys = (
        flat_df.dropna(subset=dimension.key_columns)
        .groupBy(*dimension.key_columns)
        .agg(count("*").alias("row_count"))
        .withColumn(id_column, dimension.key())
    )
    # Colliding keys are different splits of the same string, so its length bounds the window size.
    keys_per_id = count("*").over(Window.partitionBy(id_column))
    return (
        keys.withColumn("pairs", keys_per_id)
        .where("pairs > 1")
        .withColumn("safe_id", dimension.collision_free().key())
        .select(*dimension.key_columns, id_column, "pairs", "row_count", "safe_id")
    )
