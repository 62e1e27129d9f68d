"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["post_messages", "model_replies", "label_scores", "party_annotations", "communities",
          "candidates", "stop_words", "pos_lexicon", "events", "documents"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v[0][0], (list, tuple)):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool,)):
        return v
    if isinstance(v, int):
        return v
    return v


def _duck_map(v):
    if isinstance(v, dict) and set(v) == {"key", "value"}:
        return dict(zip(v["key"], v["value"]))
    return v


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c].asDict() if hasattr(r[c], "asDict") else r[c]) for c in cols))
    return out


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(_duck_map(r[i])) for i in idx) for r in data]


def _key(t):
    return tuple((x is None, repr(x)) for x in t)


def diff(spark_rows, duck_rows, limit: int = 5):
    """Rows only on one side (as multisets), each list cut to ``limit``."""
    from collections import Counter
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = sorted((a - b).elements(), key=_key)
    only_b = sorted((b - a).elements(), key=_key)
    return only_a[:limit], only_b[:limit], sum((a - b).values()), sum((b - a).values())


def _normalised(con, relation: str, cols: list[str]) -> str:
    """Select list that makes two relations comparable: rounded doubles, epoch times, sorted maps."""
    types = {r[0]: r[1].upper() for r in con.execute(f"DESCRIBE {relation}").fetchall()}
    parts = []
    for c in cols:
        t = types[c]
        q = f'"{c}"'
        if t in ("DOUBLE", "FLOAT", "REAL") or t.startswith("DECIMAL"):
            parts.append(f"round(CAST({q} AS DOUBLE), 9) AS {q}")
        elif t.startswith("TIMESTAMP"):
            parts.append(f"epoch_us({q}) AS {q}")
        elif t.startswith("MAP"):
            parts.append(f"list_sort(list_transform(map_entries({q}), lambda e: "
                         f"struct_pack(k := e.key, v := round(CAST(e.value AS DOUBLE), 9)))) AS {q}")
        elif t.endswith("[]") and ("DOUBLE" in t):
            parts.append(f"list_transform({q}, lambda x: round(x, 9)) AS {q}")
        else:
            parts.append(q)
    return ", ".join(parts)


def assert_same_in_duckdb(df, con, sql: str, scratch: str) -> int:
    """Compare as multisets inside DuckDB, after Spark writes its rows to Parquet."""
    import uuid
    cols = df.columns
    path = os.path.join(scratch, f"result-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW spark_rows AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW sql_rows AS {sql}")
    a = _normalised(con, "spark_rows", cols)
    b = _normalised(con, "sql_rows", cols)
    only_s = con.execute(f"SELECT {a} FROM spark_rows EXCEPT ALL SELECT {b} FROM sql_rows").fetchall()
    only_d = con.execute(f"SELECT {b} FROM sql_rows EXCEPT ALL SELECT {a} FROM spark_rows").fetchall()
    n = con.execute("SELECT count(*) FROM spark_rows").fetchone()[0]
    assert not only_s and not only_d, (f"{len(only_s)} rows only in Spark, {len(only_d)} only in SQL "
                                       f"(of {n}):\nspark {only_s[:5]}\nsql {only_d[:5]}")
    return n


def assert_same(df, con, sql: str, ordered: bool = False):
    cols = df.columns
    s = rows_of_spark(df)
    d = rows_of_duck(con, sql, cols)
    if ordered:
        assert s == d, f"order or rows differ: first spark {s[:3]} vs duck {d[:3]}"
    only_s, only_d, ns, nd = diff(s, d)
    assert not ns and not nd, (f"{ns} rows only in Spark, {nd} only in SQL "
                               f"(of {len(s)} / {len(d)}):\nspark {only_s}\nsql {only_d}")
    return len(s)
