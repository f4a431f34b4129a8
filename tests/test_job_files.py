"""Jobs that pass data or models through files, and rankings by ratings and words, at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orchard.plans import mail, news, ratings
from orchard.sources.tables import read_table


def test_saved_filter_scores_every_mail(spark, sf001):
    scored = mail.mail_score_saved(spark, sf001).cache()
    assert scored.count() == read_table(spark, sf001, "mail").count()
    right = scored.where("label IS NOT NULL AND NOT trained").agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert right >= 0.9 and scored.where("p_spam IS NULL OR (trained AND label IS NULL)").isEmpty()


def test_scoring_needs_a_saved_filter(spark, sf001, tmp_path):
    with pytest.raises(ValueError, match="no saved spam filter"):
        mail.score_mail(spark, str(tmp_path), read_table(spark, sf001, "mail"))


def test_mail_tree_and_rating_files_equal_their_tables(spark, sf001):
    mails = read_table(spark, sf001, "mail").select("folder", "file", "content")
    loaded = mail.mail_tree_load(spark, sf001)
    assert loaded.exceptAll(mails).isEmpty() and mails.exceptAll(loaded).isEmpty()
    rows = ratings.ratings(spark, sf001).join(ratings.titles(spark, sf001), "item_id", "left")
    rows = rows.select("user_id", "item_id", "rating", "rated_at", "title", "release_date")
    loaded = ratings.rating_files_load(spark, sf001)
    assert loaded.schema.simpleString() == rows.schema.simpleString()
    assert loaded.exceptAll(rows).isEmpty() and rows.exceptAll(loaded).isEmpty()


def test_word_selection_and_item_neighbours_ranks(spark, sf001):
    words = news.news_word_selection(spark, sf001).toPandas().sort_values("rank")
    assert words["rank"].tolist() == list(range(1, len(words) + 1))
    assert words["statistic"].round(6).is_monotonic_decreasing and words["in_share"].sum() == len(words) // 10
    near = ratings.item_neighbours(spark, sf001)
    assert near.where("cosine <= 0 OR cosine > 1 OR rank > 10 OR item_id = neighbour_id").isEmpty()
