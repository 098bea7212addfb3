"""Album labels derived from song tags, and the train/holdout split for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tagcrate.functions.tags import has_album, valid_year
from tagcrate.operators.star import ALBUMS
from tagcrate.plans.groups import most_frequent
from tagcrate.schema import ALBUM_KEY

# Hold out albums whose id starts with one of these hex digits, giving a deterministic 3/16 split.
_HOLDOUT_HASH_DIGITS = ("0", "1", "2")


def labelled_albums(flat: DataFrame) -> DataFrame:
    """Label each album with its most frequent `genre` and valid `year`, or null if it has none."""
    songs = flat.where(has_album()).withColumn("year", valid_year())
    return most_frequent(songs, ALBUM_KEY, "genre", "year")


def is_training_example(label_column: str) -> Column:
    """Check whether the album has a non-null label and is outside the holdout set."""
    return col(label_column).isNotNull() & ~ALBUMS.key().substr(1, 1).isin(
        *_HOLDOUT_HASH_DIGITS
    )
