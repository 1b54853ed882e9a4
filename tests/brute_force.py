"""Plain-Python statements of the rules, used as brute-force checks on small tables."""

from __future__ import annotations

import base64
import binascii
import json
import re

B64 = re.compile(r"[A-Za-z0-9+/]*={0,2}")


def decode_content(content):
    if content is None or not isinstance(content, str):
        return None
    s = content.replace("\r", "").replace("\n", "")
    if not B64.fullmatch(s) or len(s) % 4:
        return None
    try:
        raw = base64.b64decode(s, validate=True)
    except (binascii.Error, ValueError):
        return None
    return raw.decode("utf-8", errors="replace")


def clean(text, stops):
    if text is None:
        return None
    s = re.sub(r"[^A-Za-z0-9]+", " ", text)
    s = re.sub(r"[0-9]+", " ", s)
    for _ in range(5):
        s = re.sub(r" +[A-Za-z] +", " ", s)
    return " ".join(w for w in s.lower().split(" ") if w and w not in stops)


def clean_joined(text, stops):
    if text is None:
        return None
    return clean(" " + text.replace("\n", "") + " ", stops)


def body_object(body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def split_lines(text):
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def drop_trailing_empty(parts):
    while parts and parts[-1] == "":
        parts = parts[:-1]
    return parts
