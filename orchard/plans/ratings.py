"""Rating analysis: profiles, frequency tables, ids, per-user lists and popularity ranking.

Ratings hold one row per rating event; -1 and 0 mean "seen, not rated" and a
few ratings are NULL.  A row "counts" as a rating when its value is above 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators.ids import dense_ids
from orchard.operators.metrics import average_precision_at_k, mean_average_precision
from orchard.operators.recommend import co_rated_neighbours, default_rating, implicit_strength, latest_pairs, with_titles
from orchard.session import work_dir
from orchard.sources.lines import read_records, write_records
from orchard.sources.tables import read_table
from orchard.streaming.latest import keep_latest, read_latest


def rated() -> F.Column:
    """A row counts as a rating when its value is above 0."""
    return F.col("rating") > 0

# Year the catalogue ages are measured against.
AGE_AS_OF = 1998


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, max and min of the counted ratings."""
    r = ratings(spark, data_dir).where(rated())
    return r.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean"),
        F.stddev_pop("rating").alias("stddev"),
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
    )


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw rating value, markers and NULL included."""
    return ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: all rows, counted rows and distinct items among counted rows."""
    r = ratings(spark, data_dir)
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(rated()).alias("n_rated"),
        F.count_distinct(F.when(rated(), F.col("item_id"))).alias("n_items"),
    )


def rating_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sizes: rows, users, items, counted rows, rated pairs, unknown items and titles."""
    r = ratings(spark, data_dir)
    t = titles(spark, data_dir)
    unknown = (
        r.select("item_id").distinct().join(t.select("item_id"), "item_id", "left_anti")
        .select(F.count(F.lit(1))).scalar()
    )
    n_titles = t.select(F.count(F.lit(1))).scalar()
    pairs = r.where(rated()).select("user_id", "item_id").distinct().select(F.count(F.lit(1))).scalar()
    return r.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_if(rated()).alias("n_rated"),
    ).select(
        "n_rows", "n_users", "n_items", "n_rated",
        pairs.alias("n_pairs"), unknown.alias("n_unknown_items"), n_titles.alias("n_titles"),
    )


def release_year(date: F.Column) -> F.Column:
    """Year of a ``dd-Mon-yyyy`` date: the third of exactly three dashed parts, digits only."""
    parts = F.split(date, "-", -1)
    usable = (F.size(parts) == 3) & F.get(parts, 2).rlike("\\A[0-9]+\\z")
    return F.when(usable, F.get(parts, 2).try_cast("int"))


def title_age_histogram(spark: SparkSession, data_dir: str, as_of: int = AGE_AS_OF) -> DataFrame:
    """Catalogue items per age in years (as_of - release year); unusable dates skipped."""
    t = titles(spark, data_dir).select(release_year(F.col("release_date")).alias("year"))
    return t.where(F.col("year").isNotNull()).groupBy(
        (F.lit(as_of) - F.col("year")).cast("int").alias("age")
    ).agg(F.count(F.lit(1)).alias("n"))


def encode_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..n-1 for the distinct users, in ascending user order."""
    return dense_ids(ratings(spark, data_dir), "user_id", "idx")


def default_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the not-rated markers replaced by a neutral 3.0."""
    r = ratings(spark, data_dir)
    return r.select("user_id", "item_id", "rated_at", default_rating(F.col("rating")).alias("rating"))


def implicit_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its implicit preference strength max(rating - 2.5, 0)."""
    r = ratings(spark, data_dir)
    return r.select("user_id", "item_id", "rated_at", implicit_strength(F.col("rating")).alias("strength"))


def user_top_rated(spark: SparkSession, data_dir: str, user: int = 1, k: int = 10) -> DataFrame:
    """One user's k best-rated items (latest rating per item) with titles."""
    mine = ratings(spark, data_dir).where((F.col("user_id") == user) & rated())
    pairs = latest_pairs(mine)
    w = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("item_id").asc())
    top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return with_titles(top, titles(spark, data_dir)).select(
        F.col("rank").cast("int"), "item_id", "rating", "title"
    )


def rated_items(r: DataFrame) -> DataFrame:
    """Distinct (user, item) pairs of counted rows: the relevance truth for ranking."""
    return r.where(rated()).select("user_id", "item_id").distinct()


def user_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ascending list of distinct counted items.

    Pairs are de-duplicated before grouping, so a list never holds more than
    the catalogue's items.
    """
    truth = rated_items(ratings(spark, data_dir))
    lists = truth.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    return lists.select("user_id", "items", F.size("items").cast("int").alias("n_items"))


def popularity_list(r: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, item_id)``: the k items with most counted rows, ties item ascending (k rows)."""
    counts = r.where(rated()).groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col("item_id").asc()).limit(k)
    w = Window.orderBy(F.col("_n").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id")


def user_average_precision(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per user: average precision at k of the shared popularity list against their items."""
    r = ratings(spark, data_dir)
    return average_precision_at_k(F.broadcast(popularity_list(r, k)), rated_items(r), k)


def map_at_10_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision at 10 of the popularity list over users with counted rows."""
    return mean_average_precision(user_average_precision(spark, data_dir, 10))


def rating_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of ``rated_at``: rows, counted ratings, not-rated markers, NULLs, marker share and mean rating."""
    r = ratings(spark, data_dir)
    month = F.date_trunc("month", F.col("rated_at")).cast("date").alias("month")
    per = r.groupBy(month).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(rated()).alias("n_rated"),
        F.count_if(F.col("rating") <= 0).alias("n_markers"),
        F.count_if(F.col("rating").isNull()).alias("n_null"),
        F.avg(F.when(rated(), F.col("rating"))).alias("mean_rating"),
    )
    return per.select(
        "month", "n_rows", "n_rated", "n_markers", "n_null",
        (F.col("n_markers") / F.col("n_rows")).alias("marker_share"), "mean_rating",
    )


def item_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every rated item, the k items whose ratings by common users are most similar, with titles."""
    pairs = latest_pairs(ratings(spark, data_dir).where(rated()))
    best = with_titles(co_rated_neighbours(pairs, k), titles(spark, data_dir), "neighbour_id")
    return best.select("item_id", "rank", "neighbour_id", "cosine", "title")


def write_rating_files(spark: SparkSession, data_dir: str, out: str) -> str:
    """Export ratings as tab-separated files and the catalogue as files separated by ``|``."""
    write_records(ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_at"), f"{out}/ratings")
    write_records(titles(spark, data_dir).select("item_id", "title", "release_date"), f"{out}/titles", sep="|")
    return out


def load_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Every rating of exported files with its item's title and release date."""
    rows = read_records(spark, f"{path}/ratings", "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz")
    items = read_records(spark, f"{path}/titles", "item_id bigint, title string, release_date string", sep="|")
    return rows.join(items, "item_id", "left").select("user_id", "item_id", "rating", "rated_at", "title", "release_date")


def rating_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings and catalogue to delimited text files, then load both from the files alone."""
    return load_rating_files(spark, write_rating_files(spark, data_dir, work_dir(spark, "rating-files")))


RATING_COLUMNS = "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz"


def update_current_ratings(spark: SparkSession, source: str, store: str) -> None:
    """Read the rating files that are new at ``source`` as a stream into the table of current ratings at ``store``.

    NULL, NaN and not-rated markers never count, so they don't replace an earlier rating.
    """
    stream = spark.readStream.schema(RATING_COLUMNS).parquet(source).where(rated() & ~F.isnan("rating"))
    keep_latest(stream, f"{store}/batches", f"{store}/progress", ["user_id", "item_id"], "rated_at", "rating").awaitTermination()


def current_ratings(spark: SparkSession, store: str) -> DataFrame:
    """``(user_id, item_id, rating, rated_at)``: every user's current rating of every item, as of the batches stored so far."""
    return read_latest(spark, f"{store}/batches", RATING_COLUMNS, ["user_id", "item_id"], "rated_at", "rating")


def current_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings into a new table of current ratings and read it."""
    store = work_dir(spark, "current-ratings")
    # As a pattern, since a stream takes a plain path for a folder and the table may be one file.
    update_current_ratings(spark, f"{data_dir.rstrip('/')}/{{ratings}}.parquet", store)
    return current_ratings(spark, store)
