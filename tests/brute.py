"""Plain-Python statements of the document rules, used to check the Spark jobs row by row."""

import json
import math

MAX_INT = 2**31 - 1
MIN_INT = -(2**31)


def trim(v):
    return v.strip(" \r\n")


def is_blank(v):
    return v is None or trim(v) == ""


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def parse_object(v):
    if v is None:
        return None
    try:
        o = json.loads(trim(v), object_pairs_hook=_no_dups, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    return o if isinstance(o, dict) else None


def _reject(name):
    raise ValueError(name)


def is_whole_int(x, lo=MIN_INT, hi=MAX_INT):
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return False
    if isinstance(x, float) and (math.isinf(x) or math.isnan(x) or x != int(x)):
        return False
    return lo <= int(x) <= hi


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def is_valid_movie(o, scored=True):
    if o is None:
        return False
    if not all(is_whole_int(o.get(k)) for k in ("id", "vote_count")):
        return False
    if not all(isinstance(o.get(k), bool) for k in ("adult", "video")):
        return False
    if not all(is_number(o.get(k)) for k in ("popularity", "vote_average")):
        return False
    if not all(isinstance(o.get(k), str) for k in ("title", "original_title", "overview", "release_date", "original_language")):
        return False
    for k in ("backdrop_path", "poster_path"):
        if o.get(k) is not None and not isinstance(o.get(k), str):
            return False
    g = o.get("genre_ids")
    if not isinstance(g, list) or not all(is_whole_int(x) for x in g):
        return False
    c = o.get("comments")
    if not isinstance(c, list):
        return False
    for r in c:
        if not isinstance(r, dict):
            return False
        if not all(isinstance(r.get(k), str) for k in ("author", "url", "id", "content")):
            return False
        if scored and not is_whole_int(r.get("sentiment")):
            return False
    return True


def records(rows):
    """One (offset, value) per distinct offset."""
    seen = {}
    for off, val in rows:
        seen.setdefault(off, val)
    return sorted(seen.items())


def valid_docs(rows, scored=True):
    out = []
    for off, val in records(rows):
        o = parse_object(val)
        if is_valid_movie(o, scored):
            out.append((off, o))
    return out


def word_count(s):
    if s == "":
        return 1
    body = s.rstrip(" ")
    if body == "":
        return 0
    return body.count(" ") + 1
