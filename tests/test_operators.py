"""Operators on small tables built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import time

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from orchard.functions.text import cut_words, segment, strip_html, whitespace_tokens
from orchard.operators import features as fx
from orchard.operators.graph import build_vertices, degree_table, in_degrees, longest_path_depth, out_degrees, pagerank
from orchard.operators.ids import dense_ids, hash_split_side
from orchard.operators.intervals import merge_intervals
from orchard.operators.metrics import average_precision_at_k, curve_areas, regression_errors, weighted_f1
from orchard.sources.lines import parse_edge_list, parse_label_index, parse_labeled_text, parse_named_documents
from orchard.sources.mail import decode_text, flatten_lines


def ts(h, m=0, day=1):
    return dt.datetime(2018, 1, day, h, m)


STAYS = [  # the seven stays of the interval example plus harder cases
    ("001", "L1", ts(8), 60), ("001", "L1", ts(9), 60), ("001", "L1", ts(11), 60),
    ("001", "L3", ts(11), 60), ("001", "L3", ts(12), 30), ("001", "L3", ts(12, 40), 10),
    ("002", "L1", ts(10), 60),
    # a run of three that ends its group
    ("003", "L1", ts(8), 30), ("003", "L1", ts(8, 30), 30), ("003", "L1", ts(9), 15),
    # an overlap and an exact repeat
    ("004", "L1", ts(8), 60), ("004", "L1", ts(8, 30), 60), ("004", "L1", ts(8, 30), 60),
    # a run across midnight
    ("005", "L2", ts(23, 30), 60), ("005", "L2", ts(0, 30, day=2), 30),
    # leading zeros matter; NULL minutes are dropped
    ("05", "L2", ts(23, 30), 60), ("006", "L1", ts(8), None),
]


def stays_df(spark, rows=STAYS):
    return spark.createDataFrame(rows, "user_code string, location string, begin_at timestamp_ntz, minutes int")


def runs(df):
    return sorted(tuple(r) for r in df.select("user_code", "location", "begin_at", "end_at", "minutes").collect())


def test_merge_intervals_cases(spark):
    got = runs(merge_intervals(stays_df(spark), ["user_code", "location"]))
    assert got == [
        ("001", "L1", ts(8), ts(10), 120), ("001", "L1", ts(11), ts(12), 60),
        ("001", "L3", ts(11), ts(12, 30), 90), ("001", "L3", ts(12, 40), ts(12, 50), 10),
        ("002", "L1", ts(10), ts(11), 60),
        ("003", "L1", ts(8), ts(9, 15), 75),
        ("004", "L1", ts(8), ts(9), 60), ("004", "L1", ts(8, 30), ts(9, 30), 60), ("004", "L1", ts(8, 30), ts(9, 30), 60),
        ("005", "L2", ts(23, 30), ts(1, 0, day=2), 90),
        ("05", "L2", ts(23, 30), ts(0, 30, day=2), 60),
    ]


@pytest.mark.parametrize("bucket", ["hour", "day", "month"])
def test_merge_intervals_independent_of_bucket(spark, bucket):
    base = runs(merge_intervals(stays_df(spark), ["user_code", "location"]))
    assert runs(merge_intervals(stays_df(spark), ["user_code", "location"], bucket=bucket)) == base


def test_merge_intervals_conserves_minutes_and_is_idempotent(spark):
    once = merge_intervals(stays_df(spark), ["user_code", "location"])
    total = stays_df(spark).agg(F.sum("minutes")).first()[0]
    assert once.agg(F.sum("minutes")).first()[0] == total
    again = merge_intervals(once.select("user_code", "location", "begin_at", "minutes"), ["user_code", "location"])
    assert runs(again) == runs(once)
    for r in once.collect():
        assert (r["end_at"] - r["begin_at"]).total_seconds() == r["minutes"] * 60


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_dense_ids_is_a_bijection_in_value_order(spark, buckets):
    values = [5, 3, 3, 100, -7, 2**40, 8, None]
    df = spark.createDataFrame([(v,) for v in values], "u bigint")
    got = sorted(tuple(r) for r in dense_ids(df, "u", "idx", buckets=buckets).collect())
    assert got == [(-7, 0), (3, 1), (5, 2), (8, 3), (100, 4), (2**40, 5)]


def test_hash_split_keeps_copies_together(spark):
    df = spark.range(2000).union(spark.range(2000)).withColumn("side", hash_split_side(["id"], (0.7, 0.3), 7))
    per_id = df.groupBy("id").agg(F.count_distinct("side").alias("n")).agg(F.max("n")).first()[0]
    assert per_id == 1
    share = df.where("side = 'train'").count() / df.count()
    assert abs(share - 0.7) < 0.05


def test_feature_goldens(spark):
    df = spark.createDataFrame([(0.1,), (0.8,), (0.2,), (0.5,), (None,)], "x double")
    assert [r[0] for r in df.select(fx.binarize(F.col("x"), 0.5)).collect()] == [0.0, 1.0, 0.0, 0.0, None]
    ages = spark.createDataFrame([(12,), (19,), (20,), (36,), (53,), (-1,)], "a int")
    got = [r[0] for r in ages.select(fx.bucketize(F.col("a"), [0, 18, 35, 50, float("inf")])).collect()]
    assert got == [0.0, 1.0, 1.0, 2.0, 3.0, None]

    vec = spark.createDataFrame([(Vectors.dense([1, 0.1, -1]),), (Vectors.dense([2, 1.1, 1]),), (Vectors.dense([3, 10.1, 3]),)], ["v"])
    mm = [list(r[0]) for r in fx.min_max_scale(vec, "v", "o").select(fx.as_array("o")).collect()]
    assert np.allclose(mm, [[0, 0, 0], [0.5, 0.1, 0.5], [1, 1, 1]])

    one = spark.createDataFrame([(Vectors.dense([4, 10, 2]),), (Vectors.dense([0, 0, 0]),)], ["v"])
    l1 = [list(r[0]) for r in fx.normalize(one, "v", "o", 1.0).select(fx.as_array("o")).collect()]
    assert np.allclose(l1, [[0.25, 0.625, 0.125], [0, 0, 0]])

    poly = spark.createDataFrame([(Vectors.dense([3, -1]),)], ["v"])
    assert list(fx.polynomial_expand(poly, "v", "o", 3).select(fx.as_array("o")).first()[0]) == [3, 9, 27, -1, -3, -9, 1, 3, -1]

    d = spark.createDataFrame([(Vectors.dense([0, 1, -2, 3]),)], ["v"])
    assert np.allclose(fx.dct(d, "v", "o").select(fx.as_array("o")).first()[0], [1, -1.1481, 2, -2.7716], atol=1e-4)

    inter = spark.createDataFrame([(1.0, Vectors.dense([1, 2, 3]), Vectors.dense([8, 4, 5]))], ["a", "b", "c"])
    inter = fx.assemble(fx.assemble(inter, ["b"], "b2"), ["c"], "c2")
    got = list(fx.interact(inter, ["a", "b2", "c2"], "o").select(fx.as_array("o")).first()[0])
    assert got == [8, 4, 5, 16, 8, 10, 24, 12, 15]


def test_principal_components_match_numpy(spark):
    rows = [[0, 1, 0, 7, 0], [2, 0, 3, 4, 5], [4, 0, 0, 6, 7], [1, 1, 1, 1, 2]]
    df = spark.createDataFrame([(Vectors.dense(r),) for r in rows], ["v"])
    axes = fx.principal_components(df, "v", 2)
    cov = np.cov(np.array(rows, dtype=float).T)
    vals, vecs = np.linalg.eigh(cov)
    want = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        w = want[:, j] * np.sign(want[np.argmax(np.abs(want[:, j])), j])
        assert np.allclose(axes[:, j], w, atol=1e-8)


def test_string_index_and_one_hot(spark):
    df = spark.createDataFrame([(c,) for c in "abcaac"], "c string")
    model = fx.index_strings(df, "c", "i")
    assert model.labels == ["a", "c", "b"]
    unseen = spark.createDataFrame([("d",)], "c string")
    assert fx.index_strings(df, "c", "i", invalid="skip").transform(unseen).count() == 0
    assert fx.index_strings(df, "c", "i", invalid="keep").transform(unseen).first()["i"] == 3.0
    oh = fx.one_hot(model.transform(df).dropDuplicates(["c"]), "i", "o")
    got = {r["c"]: list(r["v"]) for r in oh.select("c", fx.as_array("o").alias("v")).collect()}
    assert got == {"a": [1.0, 0.0], "c": [0.0, 1.0], "b": [0.0, 0.0]}


def test_curve_areas_and_f1(spark):
    # Hard predictions: TP 2, FP 1, FN 1, TN 3.
    rows = [(1, 1.0), (1, 1.0), (0, 1.0), (1, 0.0), (0, 0.0), (0, 0.0), (0, 0.0)]
    df = spark.createDataFrame(rows, "label int, score double")
    roc, pr = curve_areas(df, "label", "score")
    assert round(roc, 4) == 0.7083 and round(pr, 4) == 0.6270
    assert curve_areas(df.where("label = 1"), "label", "score") == (None, None)
    f1 = weighted_f1(df.select("label", F.col("score").cast("int").alias("prediction"))).first()
    assert math.isclose(f1["weighted_f1"] + f1["one_minus_f1"], 1.0)


def test_average_precision_at_k(spark):
    recs = spark.createDataFrame([(1, 1, 1), (1, 2, 9), (1, 3, 2)], "user_id int, rank int, item_id int")
    truth = spark.createDataFrame([(1, i) for i in [1, 2, 3, 4]], "user_id int, item_id int")
    ap = average_precision_at_k(recs, truth, k=3).first()
    assert round(ap["ap"], 4) == 0.5556 and ap["hits"] == 2


def test_regression_errors_invalid_logs(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, -3.0)], "y double, p double")
    r = regression_errors(df, "y", "p").first()
    assert r["n_invalid"] == 1 and r["msle"] == 0.0 and r["mse"] == 12.5


FIVE_EDGES = [(1, 2), (2, 3), (3, 4), (4, 5), (3, 5)]


def test_five_vertex_graph(spark):
    nodes = spark.createDataFrame([(i, f"n{i}", "r") for i in range(1, 5)], "node_id bigint, name string, role string")
    arcs = spark.createDataFrame(FIVE_EDGES + [(1, 2)], "src bigint, dst bigint")
    v = build_vertices(nodes, arcs)
    assert sorted((r["node_id"], r["listed"]) for r in v.collect()) == [(1, True), (2, True), (3, True), (4, True), (5, False)]
    depth = {r[0]: r[1] for r in longest_path_depth(v, arcs).collect()}
    assert depth == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}
    outs = {r[0]: r[1] for r in out_degrees(arcs.distinct()).collect()}
    assert outs == {1: 1, 2: 1, 3: 2, 4: 1}
    ins = {r[0]: r[1] for r in in_degrees(arcs.distinct()).collect()}
    assert ins == {2: 1, 3: 1, 4: 1, 5: 2}
    deg = {r["node_id"]: (r["in_degree"], r["out_degree"], r["in_roles"]) for r in degree_table(v, arcs).collect()}
    assert deg[2] == (2, 1, 1) and deg[1] == (0, 2, 0) and deg[5] == (2, 0, 1)


def test_cycle_raises(spark):
    nodes = spark.createDataFrame([(1, "a", "r")], "node_id bigint, name string, role string")
    arcs = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src bigint, dst bigint")
    with pytest.raises(RuntimeError):
        longest_path_depth(build_vertices(nodes, arcs), arcs, max_iter=10)


def test_pagerank_matches_linear_solution(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 2), (4, 3), (4, 3), (5, 5), (2, 6)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r[0]: r[1] for r in pagerank(df, tol=1e-9).collect()}
    ids = sorted({x for e in edges for x in e})
    pos = {v: i for i, v in enumerate(ids)}
    out = {v: sum(1 for s, _ in edges if s == v) for v in ids}
    a = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        a[pos[d], pos[s]] += 1.0 / out[s]
    r = np.linalg.solve(np.eye(len(ids)) - 0.85 * a, np.full(len(ids), 0.15))
    r = r * len(ids) / r.sum()
    assert all(math.isclose(got[v], r[pos[v]], rel_tol=1e-6) for v in ids)


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 (x86, 32-bit), signed result."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def brute_top_k(q, c, k, cosine, exclude_self):
    out = []
    for qi, qv in q:
        if qv is None or (cosine and np.linalg.norm(qv) == 0):
            continue
        cand = []
        for ci, cv in c:
            if cv is None or (exclude_self and ci == qi):
                continue
            if cosine:
                if np.linalg.norm(cv) == 0:
                    continue
                s = float(np.dot(qv, cv) / (np.linalg.norm(qv) * np.linalg.norm(cv)))
            else:
                s = float(np.dot(qv, cv))
            cand.append((-s, ci, s))
        for rank, (_, ci, s) in enumerate(sorted(cand)[:k], 1):
            out.append((qi, rank, ci, s))
    return out


def test_text_parsers_on_odd_lines(spark):
    news = spark.createDataFrame([("3,a b,c",), ("no comma",), ("",), (" x,\tWord,  É ",)], "value string")
    parsed = parse_labeled_text(news).select("label", "text", whitespace_tokens(F.col("text")).alias("t")).collect()
    assert [tuple(r) for r in parsed] == [("3", "a b,c", ["a", "b,c"]), (" x", "\tWord,  É ", ["word,", "é"])]
    docs = spark.createDataFrame([("A1.txt\tHello  World",), ("A1.txt\tHello  World",), ("B2.txt hi",), (".txt\t",)], "value string")
    assert sorted(tuple(r) for r in parse_named_documents(docs).collect()) == [("", "", ""), ("A1", "A", "Hello  World")]
    edges = spark.createDataFrame([("# c",), ("",), ("  ",), ("1\t2",), (" 3   4  ",), ("5",), ("6 x",), ("7 8 9",)], "value string")
    assert sorted(tuple(r) for r in parse_edge_list(edges).collect()) == [(1, 2), (3, 4), (7, 8)]
    index = spark.createDataFrame([("SPAM ../data/a/1",), ("ham ../data/a/1",), ("ham ../data/a/2",), ("spam",), ("ham ../x",)], "value string")
    assert sorted(tuple(r) for r in parse_label_index(index).collect()) == [("a", "1", 1, 2), ("a", "2", 0, 1)]


def test_html_and_segmentation(spark):
    html = "<html><SCRIPT type='x'>a\n<b></script><style>p{}</style>Hi<br/>there<p class='c'>x-y #z</p> \n"
    df = spark.createDataFrame([(html,), (None,)], "h string")
    assert [r[0] for r in df.select(strip_html(F.col("h"))).collect()] == ["Hi\r\nthere\r\nxy z", None]
    text = spark.createDataFrame([("Spark中文分词ab1 垃圾邮件",)], "t string")
    got = text.select(segment(F.col("t"), ["分词", "垃圾邮件"])).first()[0]
    assert got == ["spark", "中", "文", "分词", "ab1", "垃圾邮件"]


def test_gbk_decoding_and_flattening(spark):
    # Made-up mail bytes: a valid GBK body, then a byte that is not valid GBK.
    good = "主题: 你好\r\n正文\r\n".encode("gbk")
    df = spark.createDataFrame([(good,), (good + b"\xff",), (b"",)], "c binary")
    decoded = [r[0] for r in df.select(decode_text(F.col("c"))).collect()]
    assert decoded[0].encode("gbk") == good and decoded[1].endswith("�") and decoded[2] == ""
    lines = spark.createDataFrame([("a\r\nb\r\n",), ("a\n\nb",), ("a\rb\r\n\r\n",)], "t string")
    assert [r[0] for r in lines.select(flatten_lines(F.col("t"))).collect()] == ["a b", "a  b", "a b "]


def test_delimited_and_file_corpus_round_trips(spark, tmp_path):
    from orchard.sources.lines import read_delimited
    from orchard.sources.mail import read_file_corpus

    rows = [("0000001", "L1", "2018-01-01 08:00:00", 60), ("0000002", 'L"2', "2018-01-01 09:00:00", None)]
    df = spark.createDataFrame(rows, "u string, loc string, t string, m int")
    for sep in [",", "\t", "|"]:
        path = str(tmp_path / f"csv{ord(sep)}")
        df.write.option("sep", sep).option("header", True).csv(path)
        back = read_delimited(spark, path, "u string, loc string, t string, m int", sep=sep, header=True)
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    # Made-up mail files in a two-level tree.
    for folder, name, body in [("000", "001", "你好".encode("gbk")), ("000", "002", b""), ("001", "000", b"ab\r\n")]:
        (tmp_path / "mail" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "mail" / folder / name).write_bytes(body)
    got = sorted((r["folder"], r["file"], bytes(r["content"])) for r in read_file_corpus(spark, str(tmp_path / "mail")).collect())
    assert got == [("000", "001", "你好".encode("gbk")), ("000", "002", b""), ("001", "000", b"ab\r\n")]


def test_point_formats_round_trip_exactly(spark, tmp_path):
    from orchard.operators.features import as_array
    from orchard.sources.lines import format_labeled_points, format_libsvm, parse_labeled_points, read_libsvm

    values = [0.1, 1e-7, 123456789.123, -0.0, 5e300, 2.0 / 3.0, 0.0, -12.5]
    rows = [(float(i), values[i % 8], values[(i + 3) % 8], values[(i + 5) % 8]) for i in range(16)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double")
    lp = str(tmp_path / "points")
    format_labeled_points(df, "y", ["a", "b", "c"]).write.text(lp)
    back = parse_labeled_points(spark.read.schema("value string").text(lp)).collect()
    assert sorted((r["label"], tuple(r["features"])) for r in back) == sorted((r[0], tuple(r[1:])) for r in rows)
    sv = str(tmp_path / "libsvm")
    format_libsvm(df, "y", ["a", "b", "c"]).write.text(sv)
    dense = read_libsvm(spark, sv, 3).select("label", as_array("features").alias("f")).collect()
    # Zero entries are left out of the file, so -0.0 reads back as 0.0.
    want = sorted((r[0], tuple(0.0 if v == 0 else v for v in r[1:])) for r in rows)
    assert sorted((r["label"], tuple(r["f"])) for r in dense) == want


def test_propagate_min_labels_give_connected_components(spark):
    from orchard.operators.graph import propagate

    edges = [(1, 2), (2, 3), (4, 5), (6, 6)]
    both = edges + [(d, s) for s, d in edges]
    df = spark.createDataFrame(both, "src bigint, dst bigint")
    state = spark.createDataFrame([(i, i) for i in range(1, 8)], "id bigint, value bigint")
    labels = {r[0]: r[1] for r in propagate(state, df, lambda v: v, "min").collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7}


def test_dense_ids_of_strings_over_many_partitions(spark):
    df = spark.createDataFrame([(f"k{i % 900:04}",) for i in range(2000)], "u string")
    got = dense_ids(df, "u", "idx", buckets=2000).orderBy("u").collect()
    assert [r["idx"] for r in got] == list(range(900))


def test_connected_components_of_chains_stars_and_loops(spark):
    from orchard.operators.graph import connected_components

    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 400)] + [(400, 399)]
    df = spark.createDataFrame([*chain, *star, *star, (5, 5), (None, 3), (9, None)], "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(df).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(300, 401)]} | {5: 5}
    assert got == expected
    assert connected_components(df.limit(0)).count() == 0


def test_segmentation_keeps_dictionary_terms(spark):
    text = spark.createDataFrame([("GBK码 垃 圾邮件 垃圾桶 甲乙丙",)], "t string")
    got = text.select(segment(F.col("t"), ["gbk 码", "垃圾邮件", "垃圾", " 乙丙 ", "", "乙丙"])).first()[0]
    assert got == ["gbk码", "垃圾邮件", "垃圾", "桶", "甲", "乙丙"]
    inside = spark.createDataFrame([("xGBK码 12024年",), (None,), ("",)], "t string").select(segment(F.col("t"), ["GBK码", "2024年"])).collect()
    assert [r[0] for r in inside] == [["x", "gbk码", "1", "2024年"], None, []]


def test_segmentation_matches_a_search_at_every_place():
    rng = random.Random(1)
    for _ in range(5000):
        terms = tuple({"".join(rng.choices("ab1甲乙", k=rng.randint(1, 5))) for _ in range(rng.randint(0, 6))})
        text = "".join(rng.choices("ab1甲乙.", k=rng.randint(0, 25)))
        want, other, i = [], "", 0
        while i <= len(text):
            term = max((t for t in terms if text.startswith(t, i)), key=len, default="")
            if term or i == len(text):
                want += re.findall("[甲乙]|[ab1]+", other) + [term] * bool(term)
                other = ""
            else:
                other += text[i]
            i += len(term) or 1
        assert cut_words(text, terms) == want


def test_segmentation_time_does_not_grow_with_the_dictionary():
    rng = random.Random(2)
    text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(50_000))
    few, many = (tuple("".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(3)) for _ in range(n)) for n in (10, 30_000))
    times = []
    for terms in (few, many):
        cut_words("", terms)
        start = time.process_time()
        cut_words(text, terms)
        times.append(time.process_time() - start)
    assert times[1] < 5 * times[0] + 0.05


def test_record_files_round_trip(spark, tmp_path):
    from orchard.sources.lines import read_records, write_records

    # Made-up texts with every character that could end a field or a line.
    texts = [None, "", " a ", "\\N", "\\", "\\t\\e", "a\tb|c\"d\"", "one\ntwo\r\nthree\r", "Ærø 你好", "\\\\p|\\p"]
    rows = spark.createDataFrame([((1 << 40) + i, t, None if i % 2 else i / 3) for i, t in enumerate(texts)], "id bigint, text string, x double")
    rows = rows.withColumn("at", F.expr("timestamp_ntz'2020-02-29 23:59:59.000001'"))
    for name, sep in [("tabs", "\t"), ("bars", "|")]:
        back = read_records(spark, write_records(rows, str(tmp_path / name), sep), "id bigint, text string, x double, at timestamp_ntz", sep)
        assert back.dtypes == rows.dtypes and sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)


def test_mail_tree_keeps_any_name(spark, tmp_path):
    from orchard.sources.mail import read_file_corpus, write_file_corpus

    # Made-up mails.
    rows = [("000", "001", b""), ("a b", "50%.gz", b"\r\n\xff"), ("#1", "x:y", b"z"), ("_h", ".f", b"1"), ("é", "你", "你".encode("gbk"))]
    mail = spark.createDataFrame(rows, "folder string, file string, content binary")
    assert write_file_corpus(mail, f"file:{tmp_path}/tree") == 5
    assert sorted((r[0], r[1], bytes(r[2])) for r in read_file_corpus(spark, f"file:{tmp_path}/tree").collect()) == sorted(rows)
    with pytest.raises(Exception, match="not a file or folder name"):
        write_file_corpus(spark.createDataFrame([("..", "a", b"")], mail.schema), str(tmp_path / "bad"))
