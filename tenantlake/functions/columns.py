"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of a text; ``$`` also matches before a final line break.
# An identifier shaped as 8-4-4-4-12 hexadecimal digits, either case.
GUID_PATTERN = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
# Standard base64 alphabet with padding, nothing else (no blanks, no breaks).
BASE64_PATTERN = "^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\\z"
# A plain decimal number with an optional sign (no exponent, no grouping).
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_key(c: str | Column = "user_id") -> Column:
    """A user as the lower-cased principal name without surrounding blanks."""
    return F.lower(F.trim(col_or(c)))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(col_or(c))


def guid_from_md5(text: Column) -> Column:
    """MD5 of the UTF-8 text written as a lower-case 8-4-4-4-12 identifier."""
    h = F.md5(F.encode(text, "UTF-8"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4),
                       F.substring(h, 21, 12))


def is_guid(c: str | Column) -> Column:
    return F.coalesce(col_or(c).rlike("^" + GUID_PATTERN + r"\z"), F.lit(False))


def decode_base64_strict(c: str | Column) -> Column:
    """Bytes of standard base64 text; NULL when the text is not exactly that."""
    c = col_or(c)
    return F.when(c.rlike(BASE64_PATTERN), F.try_to_binary(c, F.lit("base64")))


def decode_utf8_strict(b: Column) -> Column:
    """UTF-8 text of bytes; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))


def decode_payload(c: str | Column) -> Column:
    """Text of a base64-of-UTF-8 payload, NULL when either step fails."""
    return decode_utf8_strict(decode_base64_strict(c))


def encode_payload(text: Column) -> Column:
    """Standard base64 of the UTF-8 text, padded and without line breaks."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), "[\\r\\n]", "")


def strict_double(c: str | Column) -> Column:
    """The text as DOUBLE when, blanks aside, it is a plain decimal number."""
    t = F.trim(col_or(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def null_safe_changed(prev: Column, cur: Column) -> Column:
    """True when a value differs from the previous one, NULL being a value."""
    return ~prev.eqNullSafe(cur)


def cast_columns(df, types: dict[str, str], strict: bool = True):
    """``df`` with the named columns cast to the given types. Strict casts
    fail the job on a value that does not convert (ANSI); otherwise such
    values become NULL."""
    return df.withColumns({c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t))
                           for c, t in types.items()})


def extract_fields(df, paths: dict[str, str], require: tuple[str, ...] = ()):
    """Project nested fields: ``paths`` maps output names to dotted paths
    (``a.b.c``, array elements as ``a[0].b``; a missing element is NULL, not
    an error); rows missing any field named in ``require`` are dropped."""
    def tolerant(path: str) -> str:
        while True:
            m = re.search(r"([A-Za-z_][\w.]*(?:\([^()]*\))?)\[(\d+)\]", path)
            if not m:
                return path
            path = path[:m.start()] + f"get({m.group(1)}, {m.group(2)})" + path[m.end():]

    out = df.select(*[F.expr(tolerant(p)).alias(name) for name, p in paths.items()])
    for name in require:
        out = out.where(F.col(name).isNotNull())
    return out


def nest_to_json(layout: Column, keep_nulls: bool = True) -> Column:
    """Render a nested ``struct``/``array`` layout as JSON text; NULL fields
    are written as ``null`` unless ``keep_nulls`` is false."""
    return F.to_json(layout, {"ignoreNullFields": "false" if keep_nulls else "true"})
