"""Order-insensitive comparison of Spark rows with DuckDB rows."""
import datetime
import decimal
import math


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        return ("n", None if math.isnan(v) else round(v, 6))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql):
    got = rows(spark_df.collect())
    exp = rows(con.execute(sql).fetchall())
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
