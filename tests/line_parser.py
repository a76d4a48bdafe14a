"""A plain-Python reading of the delivery line rules, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import re
import sys

sys.setrecursionlimit(20000)

HEADER = "song_id,song,chart_pos,chart_date,country_id,chart,move,num_streams"
INT_RE = re.compile(r"-?[0-9]+")
LIMITS = {"bigint": 2**63, "int": 2**31}


def _quoted(line: str, i: int):
    """Content and end of a quoted field starting at ``i``, or None.

    Inside quotes a doubled quote or a backslash-quote stands for one quote;
    the field must close with a quote followed by a comma or the line end.
    Longer readings are tried first.
    """
    n = len(line)
    failed: set[int] = set()

    def walk(j: int):
        if j in failed:
            return None
        if j < n:
            for token, size in (('""', 2), ('\\"', 2)):
                if line.startswith(token, j):
                    rest = walk(j + size)
                    if rest is not None:
                        return ['"'] + rest[0], rest[1]
            if line[j] != '"':
                rest = walk(j + 1)
                if rest is not None:
                    return [line[j]] + rest[0], rest[1]
            elif j + 1 == n or line[j + 1] == ",":
                return [], j + 1
        failed.add(j)
        return None

    found = walk(i + 1)
    return None if found is None else ("".join(found[0]), found[1])


def split(line: str) -> list[str]:
    """Fields of one CSV line, split at commas outside quotes and unquoted."""
    fields, i, n = [], 0, len(line)
    while True:
        found = _quoted(line, i) if i < n and line[i] == '"' else None
        if found is not None:
            fields.append(found[0])
            i = found[1]
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1


def to_int(text, kind):
    if text is None or not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -LIMITS[kind] <= v < LIMITS[kind] else None


def to_date(text):
    if text is None:
        return None
    head = text[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def typed(fields: list[str]) -> tuple:
    f = [(fields[i] if i < len(fields) and fields[i] != "" else None) for i in range(8)]
    return (
        to_int(f[0], "bigint"), f[1], to_int(f[2], "int"), to_date(f[3]),
        to_int(f[4], "int"), f[5], f[6], to_int(f[7], "bigint"),
    )


def classify(line: str):
    """(typed row, reason) of one raw line; reason None when valid."""
    text = line[:-1] if line.endswith("\r") else line
    fields = split(text)
    row = typed(fields)
    if text == "":
        return row, "empty"
    if text == HEADER:
        return row, "header"
    if len(fields) != 8:
        return row, "field_count"
    bad = row[0] is None or row[2] is None or row[4] is None or row[3] is None
    bad = bad or (fields[7] != "" and row[7] is None)
    return row, ("bad_value" if bad else None)
