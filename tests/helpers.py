import datetime as dt
import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows):
    a, b = multiset(spark_rows), multiset(duck_rows)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    assert a == b, f"only in Spark: {list((a - b).items())[:3]}; only in DuckDB: {list((b - a).items())[:3]}"
