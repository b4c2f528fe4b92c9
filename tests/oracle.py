"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import pandas as pd

TABLES = ["plants", "plant_sensors", "readings", "landing_files", "file_ledger", "rule_entries",
          "exclusion_forms", "plant_params", "runs"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.sql(sql).to_arrow_table().to_pandas()


def _canon(x):
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, float):
        return None if x != x else repr(round(x, 9))
    if isinstance(x, decimal.Decimal):
        return "0" if x == 0 else str(x.normalize())
    if isinstance(x, (pd.Timestamp, datetime.datetime, datetime.date)):
        return pd.Timestamp(x).isoformat()
    if hasattr(x, "tolist"):
        return str([_canon(v) for v in x.tolist()])
    if isinstance(x, list):
        return str([_canon(v) for v in x])
    return str(x)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_canon(v) for v in df[c].tolist()] for c in df.columns})
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def differences(got: pd.DataFrame, expected: pd.DataFrame) -> pd.DataFrame:
    a, b = canonical(got), canonical(expected[list(got.columns)])
    merged = a.merge(b, how="outer", indicator=True)
    return merged[merged["_merge"] != "both"]
