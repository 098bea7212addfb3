"""From raw tag reads to flat rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_substr,
    struct,
    substring_index,
    when,
)

from tagcrate.functions.durations import seconds_to_ms, seconds_to_ms_text
from tagcrate.functions.frames import DISC_FRAME, TAG_FRAMES, frame_text, tag_text
from tagcrate.functions.genres import genre_name
from tagcrate.functions.tags import has_album, parse_numeric_tags
from tagcrate.functions.text import garbled
from tagcrate.functions.values import is_finite
from tagcrate.operators.folders import audio_files, walk_audio_files
from tagcrate.plans.groups import latest_per_key
from tagcrate.plans.joins import salted_lookup_join
from tagcrate.schema import ALBUM_KEY, TAG_COLUMNS

READ_ORDER = ("read_at", "read_id")
LENGTH_SOURCES = ("no_tags", "tagged_length", "measured_length", "no_length")

_NUMBER_OF_TOTAL = r"\A[0-9]{1,4}/[0-9]{1,4}\z"


def length_source() -> Column:
    """Where a read's length comes from, or why it has none: one of `LENGTH_SOURCES`."""
    return (
        when(col("frames").isNull(), "no_tags")
        .when(tag_text("length").isNotNull(), "tagged_length")
        .when(is_finite(col("audio_seconds")), "measured_length")
        .otherwise("no_length")
    )


def clean_tags(reads: DataFrame) -> DataFrame:
    """The typed tags of every read that found any; an untagged length is the measured one."""
    numbers = parse_numeric_tags()
    measured = seconds_to_ms(col("audio_seconds"))
    numbers["length"] = when(col("length").isNull(), measured).otherwise(
        numbers["length"]
    )
    return (
        _extract_tag_texts(reads)
        .withColumns(numbers)
        .select("read_id", "entry_id", *TAG_COLUMNS)
    )


def scrape(entries: DataFrame, reads: DataFrame) -> DataFrame:
    """One row of flat text columns for every usable read of a reached audio file."""
    paths = walk_audio_files(entries).select("entry_id", "path")
    tags = _scraped_tags(reads, "entry_id")
    located = salted_lookup_join(tags, paths, ["entry_id"], "inner", keys_like=reads)
    return _with_recorded_filename(located)


def scrape_files(reads: DataFrame) -> DataFrame:
    """Like `scrape`, for the reads of `tagcrate.sources.audio`. Numbered genres get their names."""
    tags = _scraped_tags(reads, "path")
    return _with_recorded_filename(tags.withColumn("genre", genre_name("genre")))


def _scraped_tags(reads: DataFrame, *keep: str) -> DataFrame:
    """The tags as a scrape records them: clipped but unparsed, and only for reads with a length."""
    length = coalesce("length", seconds_to_ms_text(col("audio_seconds")))
    timed = (
        _extract_tag_texts(reads)
        .withColumn("length", length)
        .where(col("length").isNotNull())
    )
    return timed.select(*TAG_COLUMNS, *keep)


def _with_recorded_filename(tags: DataFrame) -> DataFrame:
    """The flat text columns of scraped tags that have their file's true `path`."""
    return tags.select(*TAG_COLUMNS, garbled(col("path")).alias("filename"))


def _extract_tag_texts(reads: DataFrame) -> DataFrame:
    tagged = reads.where(col("frames").isNotNull())
    return tagged.withColumns({tag: tag_text(tag) for tag in TAG_COLUMNS})


def scrape_outcomes(entries: DataFrame, reads: DataFrame) -> DataFrame:
    """For every audio file, its number of reads and the `outcome` of the last one."""
    read = struct(*READ_ORDER, length_source().alias("source"))
    per_file = reads.groupBy("entry_id").agg(
        count("*").alias("reads"), F.max(read).alias("last")
    )
    source = col("last.source")
    outcome = (
        when(col("last").isNull(), "unread")
        .when(col("modified_at") > col("last.read_at"), "stale")
        .when(source.isin("no_tags", "no_length"), source)
        .otherwise("scraped")
    )
    return (
        audio_files(entries)
        .join(per_file, "entry_id", "left")
        .select(
            "entry_id",
            coalesce("reads", lit(0)).alias("reads"),
            col("last.read_id").alias("last_read_id"),
            outcome.alias("outcome"),
        )
    )


def disc_completeness(reads: DataFrame) -> DataFrame:
    """Whether each disc has all the songs that its `number/total` tags declare."""
    tags = reads.select(
        "entry_id",
        *READ_ORDER,
        *(tag_text(tag).alias(tag) for tag in ALBUM_KEY),
        frame_text(DISC_FRAME).alias("disc"),
        regexp_substr(frame_text(TAG_FRAMES["track"]), lit(_NUMBER_OF_TOTAL)).alias(
            "place"
        ),
    )
    number = substring_index("place", "/", 1).cast("int")
    total = substring_index("place", "/", -1).cast("int")
    return (
        latest_per_key(tags, ["entry_id"], READ_ORDER)
        .where(has_album() & number.between(1, total))
        .groupBy(*ALBUM_KEY, "disc")
        .agg(
            F.max(total).alias("declared"),
            count_distinct(number).cast("int").alias("present"),
        )
        .withColumn("complete", col("declared") == col("present"))
    )
