import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starlens.operators import collaborative as cf
from tests import brute_force as ref

INT = re.compile(r"[+-]?[0-9]+")
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_line(line):
    fields = ref.drop_trailing_empty(re.split(r",|::|[ \t\n\x0b\f\r]", line))
    if len(fields) != 3 or not INT.fullmatch(fields[0]) or not INT.fullmatch(fields[1]) or not NUM.fullmatch(fields[2]):
        return None
    u, i = int(fields[0]), int(fields[1])
    if not all(-(2**31) <= x < 2**31 for x in (u, i)):
        return None
    return (u, i, float(fields[2]))


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_smallest_ids(spark):
    df = spark.createDataFrame([(5, 1, 1.0), (3, 9, 1.0), (3, 2, 1.0), (8, 7, 1.0)], "user_id int, item_id int, rating float")
    got = [tuple(r) for r in cf.smallest_ids(df, "user_id").collect()]
    assert got == [("user_id", 1, 3), ("user_id", 2, 5), ("user_id", 3, 8)]


def test_split_does_not_depend_on_how_rows_are_dealt(spark):
    rows = [(u, i, (u * i) % 5 + 1) for u in range(40) for i in range(10)] + [(1, 1, 2)] * 30
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating int")
    splits = [Counter(tuple(r) for r in cf.split_ratings(ratings.repartition(n)).collect()) for n in (1, 2, 16)]
    assert splits[0] == splits[1] == splits[2]
    assert {side for *_, side in splits[0]} == {"train", "test"}
