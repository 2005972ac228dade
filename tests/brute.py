"""Plain-Python restatements of column rules, for brute-force checks."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from functools import lru_cache

import pyarrow.parquet as pq


def python_decode(tag: str) -> str | None:
    """Brute-force decoder: '+' to space, %XX bytes as UTF-8, malformed escape gives None."""
    out, i = bytearray(), 0
    raw = tag.encode("utf-8")
    hexdigits = b"0123456789abcdefABCDEF"
    while i < len(raw):
        ch = raw[i : i + 1]
        if ch == b"%":
            pair = raw[i + 1 : i + 3]
            if len(pair) < 2 or any(c not in hexdigits for c in pair):
                return None
            out.append(int(pair, 16))
            i += 3
        elif ch == b"+":
            out += b" "
            i += 1
        else:
            out += ch
            i += 1
    return out.decode("utf-8", errors="replace")


@lru_cache(maxsize=12)
def table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def event_param(row: dict, key: str):
    """An event's parameter, whichever type it has."""
    for param in row["event_params"]:
        if param["key"] == key:
            value = param["value"]
            return value["int_value"] if value["string_value"] is None else value["string_value"]
    return None


def utc(micros: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)
