"""Compare a Spark result with DuckDB SQL over the same tables, as multisets."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
import duckdb

from paycanon.plans.reference_sql import SQL_DIR, statement
TABLES = ("card_feed", "transfer_feed", "bill_feed", "fx_rates", "legacy_events", "quarantine_history")
JSON_COLUMNS = {"counterparty_metadata", "payment_method_details", "raw_payload", "raw"}


def oracle_sql(name: str) -> str:
    return statement(name)


def run_oracle(data_dir: str, name: str, sql: str | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql or oracle_sql(name))
    return rel.columns, rel.fetchall()


def _norm(col: str, v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(col, x) for x in v)
    if col in JSON_COLUMNS and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(columns, rows):
    return Counter(tuple(_norm(c, v) for c, v in zip(columns, r)) for r in rows)


def assert_same(spark_df, data_dir: str, name: str, ordered: bool = False, sql: str | None = None):
    o_cols, o_rows = run_oracle(data_dir, name, sql)
    s_cols = spark_df.columns
    assert [c.lower() for c in s_cols] == [c.lower() for c in o_cols], (s_cols, o_cols)
    s_rows = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got = [tuple(_norm(c, v) for c, v in zip(s_cols, r)) for r in s_rows]
        want = [tuple(_norm(c, v) for c, v in zip(o_cols, r)) for r in o_rows]
        assert got == want
        return
    got, want = rows_of(s_cols, s_rows), rows_of(o_cols, o_rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
