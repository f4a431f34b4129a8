"""Jobs without an exact statement: laws, brute-force checks and quality bars at sf0.01."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.plans import documents, graphs, mail, news, rentals
from tests.compare import duck


def test_news_classifier_quality(spark, sf001):
    scored = news.news_classifier(spark, sf001)
    assert scored.columns == ["label", "text", "prediction"]
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= 0.85


def test_model_roundtrip_predicts_the_same(spark, sf001):
    rows = news.model_roundtrip(spark, sf001)
    assert rows.where(F.col("prediction") != F.col("prediction_loaded")).count() == 0
    assert rows.count() == news.labelled_news(spark, sf001).count()


@pytest.mark.parametrize("job,acc_min", [(mail.spam_filter_nb, 0.9), (mail.spam_filter_lr, 0.85)])
def test_spam_filters(spark, sf001, job, acc_min):
    scored = job(spark, sf001)
    m = scored.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
        (F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)) / F.count_if(F.col("label") == 1)).alias("recall"),
        F.min("p_spam").alias("lo"), F.max("p_spam").alias("hi"),
    ).first()
    assert m["acc"] >= acc_min and 0.0 <= m["lo"] and m["hi"] <= 1.0
    if job is mail.spam_filter_nb:
        assert m["recall"] >= 0.85


def test_mail_ingest(spark, sf001):
    rows = mail.mail_ingest(spark, sf001)
    n_mail = spark.read.parquet(os.path.join(sf001, "mail.parquet")).count()
    assert rows.count() == n_mail
    assert rows.where(F.col("text").contains("\n") | F.col("text").contains("\r")).count() == 0
    index = mail.mail_label_index(spark, sf001)
    unlabelled = rows.join(index, ["folder", "file"], "left_anti")
    assert unlabelled.where(F.col("label").isNotNull()).count() == 0


def test_mail_segment_and_stage(spark, sf001):
    words = mail.mail_segment(spark, sf001)
    assert words.where(F.exists("words", lambda w: w.contains(" "))).count() == 0
    staged = mail.mail_token_stage(spark, sf001)
    assert {"category", "words"} <= set(staged.columns)
    assert staged.where(F.col("category").isNull()).count() == 0


def test_weather_tree_beats_majority(spark, sf001):
    scored = rentals.weather_tree_classifier(spark, sf001)
    n = scored.count()
    acc = scored.where(F.col("weathersit") == F.col("predicted")).count() / n
    major = scored.groupBy("weathersit").count().agg(F.max("count")).first()[0] / n
    assert acc >= major + 0.05
    nodes = rentals.describe_tree(spark, sf001)
    assert nodes.where("node_id = 0").count() == 1


def test_rentals_regression_beats_the_mean(spark, sf001):
    rows = {r["model"]: r for r in rentals.rentals_regression(spark, sf001).collect()}
    sd = rentals.records(spark, sf001).where("hum IS NOT NULL").agg(F.stddev_pop("cnt")).first()[0]
    assert set(rows) == {"least_squares", "regression_tree"}
    assert all(r["rmse"] < sd for r in rows.values())


def test_regularization_sweep_laws(spark, sf001):
    rows = sorted(rentals.regularization_sweep(spark, sf001).collect(), key=lambda r: r["reg"])
    assert [r["reg"] for r in rows] == [0.0, 0.01, 0.1, 1.0, 100.0, 1000.0]
    for a, b in zip(rows, rows[1:]):
        assert b["rmse"] >= a["rmse"] * (1 - 1e-3)
    r = rentals.records(spark, sf001).where("hum IS NOT NULL AND cnt <> 0")
    sd = r.agg(F.stddev_pop(F.log(F.col("cnt").cast("double")))).first()[0]
    assert math.isclose(rows[-1]["rmse"], sd, rel_tol=1e-6)


def test_elastic_net_points_laws(spark, sf001):
    r = rentals.elastic_net_points(spark, sf001).first()
    var = rentals.records(spark, sf001).where("hum IS NOT NULL").agg(F.var_pop("cnt")).first()[0]
    assert r["iterations"] <= 10 and len(r["coefficients"]) == 4
    assert r["rmse"] <= math.sqrt(var) + 1e-9
    assert math.isclose(r["r2"], 1 - r["rmse"] ** 2 / var, rel_tol=1e-6)


def test_quantile_bins_error_bound(spark, sf001):
    rows = rentals.quantile_bins_cnt(spark, sf001).collect()
    n = len(rows)
    cnts = np.array([r["cnt"] for r in rows])
    splits = sorted({r["hi"] for r in rows if r["bucket"] == 0.0} | {r["lo"] for r in rows if r["bucket"] == 2.0})
    for s, target in zip(splits, [n / 3, 2 * n / 3]):
        below, upto = (cnts < s).sum(), (cnts <= s).sum()
        assert below - 0.001 * n <= target <= upto + 0.001 * n
    assert all(r["lo"] <= r["cnt"] < r["hi"] for r in rows)


def test_train_test_split_share(spark, sf001):
    sides = rentals.train_test_split(spark, os.path.join(os.path.dirname(sf001), "sf0.1"))
    n = sides.count()
    assert n == sides.select("instant").distinct().count()
    share = sides.where("side = 'train'").count() / n
    assert n < 5000 or abs(share - 0.7) <= 0.02


def test_index_vector_categories(spark, sf001):
    rows = rentals.index_vector(spark, sf001).collect()
    cats = rows[0]["categorical"]
    raw = rentals.records(spark, sf001).select("season", "yr", "mnth", "hr", "weathersit", "temp").collect()
    distinct = [len({r[i] for r in raw}) for i in range(6)]
    assert cats == [i for i, d in enumerate(distinct) if d <= 10]
    for i in cats:
        values = sorted({float(r[i]) for r in raw})
        order = ([0.0] if 0.0 in values else []) + [v for v in values if v != 0.0]
        mapping = {v: float(j) for j, v in enumerate(order)}
        by_id = {r["instant"]: r for r in rows}
        for rec in rentals.records(spark, sf001).select("instant", ["season", "yr", "mnth", "hr", "weathersit", "temp"][i]).collect():
            assert by_id[rec[0]]["indexed"][i] == mapping[float(rec[1])]


def test_pca_weather_matches_numpy(spark, sf001):
    rows = rentals.pca_weather(spark, sf001).collect()
    raw = rentals.weather_records(spark, sf001).select("instant", *rentals.WEATHER).collect()
    x = np.array([[r[c] for c in rentals.WEATHER] for r in raw])
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    axes = vecs[:, np.argsort(vals)[::-1][:3]]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(3)])
    want = {r["instant"]: x[i] @ axes for i, r in enumerate(raw)}
    assert all(np.allclose(r["pc"], want[r["instant"]], atol=1e-7) for r in rows)


def test_hashed_counts_sum_to_token_counts(spark, sf001):
    counts = documents.doc_hashing_tf(spark, sf001).groupBy("name").agg(F.sum("count").alias("n"))
    tokens = documents.doc_tf_idf(spark, sf001).groupBy("name").agg(F.sum("count").alias("n"))
    assert counts.join(tokens, ["name", "n"], "left_anti").count() == 0
    d = documents.hash_dictionary(spark, sf001)
    assert d.count() == d.select("token").distinct().count()


def test_documents_in_unlearned_languages_are_scored_too(spark, tmp_path):
    from orchard.operators.ids import hash_split_side
    from orchard.plans.corpus import documents_language_classifier

    rows = spark.range(200).withColumn("held", hash_split_side([F.col("id")], (0.7, 0.3), 42) == "test").select(
        F.col("id").alias("doc_id"), F.when(F.col("held") & (F.col("id") % 2 == 0), "xx").when(F.col("id") % 3 == 0, "en").otherwise("de").alias("lang"),
        F.when(F.col("id") % 3 == 0, "the house").otherwise("das haus").alias("text"), "held")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = documents_language_classifier(spark, str(tmp_path)).collect()
    assert sum(r["n"] for r in found) == rows.where("held").count()
    assert {r["lang"] for r in found} == {"xx", "en", "de"} and {r["predicted"] for r in found} == {"en", "de"}


def test_corpus_files_follow_folder_sizes(spark, tmp_path):
    from orchard.sources.mail import write_labeled_text

    rows = spark.range(3000, numPartitions=12).select(F.when(F.col("id") < 2000, "big").otherwise(F.concat(F.lit("f"), F.col("id") % 5)).alias("folder"), F.lit(1).alias("label"),
                                                      F.concat(F.lit("text number "), "id").alias("text"))
    # Small shuffles are packed into one task; a large one isn't, and neither is this.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_labeled_text(rows, str(tmp_path / "corpus"), file_bytes=10_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = {d.name: len(list(d.glob("part-*"))) for d in (tmp_path / "corpus").iterdir() if d.is_dir()}
    assert 2 <= files.pop("folder=big") <= 4 and set(files.values()) == {1}
    assert spark.read.text(path).count() == 3000


def _list_laws(df, owner, other):
    rows = df.collect()
    lists = {}
    for r in rows:
        lists.setdefault(r[owner], []).append((r["rank"], r[other], r["score"]))
    for items in lists.values():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1)) and len(items) <= 10
        assert len({i[1] for i in items}) == len(items)
        assert all(a[2] >= b[2] for a, b in zip(items, items[1:]))
    return lists


def test_pagerank_within_tolerance_of_exact(spark, sf001):
    ranks = {r[0]: r[1] for r in graphs.pagerank(spark, sf001).collect()}
    edges = duck(sf001).sql(open(os.path.join(os.path.dirname(graphs.__file__), "edge_list_parse.sql")).read()).fetchall()
    ids = sorted({x for e in edges for x in e})
    pos = {v: i for i, v in enumerate(ids)}
    out = np.zeros(len(ids))
    for s, _ in edges:
        out[pos[s]] += 1
    a = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        a[pos[d], pos[s]] += 1.0 / out[pos[s]]
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * a, np.full(len(ids), 0.15))
    exact *= len(ids) / exact.sum()
    assert set(ranks) == set(ids)
    assert all(abs(ranks[v] - exact[pos[v]]) <= 0.05 * exact[pos[v]] for v in ids)


def test_language_classifier_is_accurate(spark, sf001):
    from orchard.plans import corpus

    confusion = corpus.documents_language_classifier(spark, sf001).collect()
    n = sum(r["n"] for r in confusion)
    right = sum(r["n"] for r in confusion if r["lang"] == r["predicted"])
    assert n > 0 and right / n >= 0.95


def test_mail_ingest_rerun_writes_each_folder_once(spark, sf001, tmp_path):
    out = str(tmp_path / "corpus")
    first = mail.mail_ingest(spark, sf001, out).count()
    mail.mail_ingest(spark, sf001, out).count()
    back = spark.read.text(out)
    assert back.count() == first
    assert set(back.columns) == {"value", "folder"}
    labelled = back.where(~F.col("value").startswith(":")).count()
    assert labelled == mail.decoded_mail(spark, sf001).where("label IS NOT NULL").count()
