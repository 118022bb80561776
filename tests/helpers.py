import json
import math
from datetime import datetime, timedelta, timezone

import duckdb
import pandas as pd

EPOCH_2024 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return EPOCH_2024 + timedelta(seconds=seconds)


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted([tuple(norm(x) for x in r) for r in records], key=repr)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("order_ledger", "risk_flags", "order_intake", "screened_feed", "risk_updates", "velocity_state"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def body(**fields) -> str:
    return json.dumps(fields)


def write_tables(spark, folder: str, **tables) -> str:
    """Write small DataFrames as <folder>/<name>.parquet, as the jobs read them."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
