"""Column expressions that parse and type-check JSON movie documents.

Every message on a topic carries one movie document as text. The checks here
run inside the JVM on Spark's VARIANT type: the text is parsed once per row
and each rule below is a cheap lookup into the parsed binary value, so no
Python runs per row and the whole check fuses into one codegen stage.

Rules (the same for every job that reads documents):

* A value is *blank* when it is null or empty after trimming spaces, CR and LF
  from both ends. Tabs are not trimmed.
* A value is *one JSON object* when the trimmed text parses as a single JSON
  object, with no repeated key at any depth, no single quotes and nothing
  after the closing brace.
* A *whole number* is a JSON number with an integral value inside the signed
  32-bit range; ``5`` and ``5.0`` qualify, ``1.5``, ``"5"`` and ``2147483648``
  do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of a message before it is judged.
TRIM_CHARS = " \r\n"

# Spark's JSON parser stops at the end of the first value and ignores what
# follows. To reject trailing text, the value is parsed as the first element
# of a two-element array whose second element is this marker: any text after
# the object either breaks the parse or changes the array's shape.
_END_MARKER = "\u0000end-of-document"
_END_MARKER_JSON = '"\\u0000end-of-document"'

# Movie fields and the kind of value each one must hold.
INT_FIELDS = ("id", "vote_count")
BOOL_FIELDS = ("adult", "video")
NUMBER_FIELDS = ("popularity", "vote_average")
STRING_FIELDS = ("title", "original_title", "overview", "release_date", "original_language")
OPTIONAL_STRING_FIELDS = ("backdrop_path", "poster_path")
REVIEW_STRING_FIELDS = ("author", "url", "id", "content")


def trimmed(value: Column | str) -> Column:
    """The message value with spaces, CR and LF removed from both ends."""
    return F.btrim(F.col(value) if isinstance(value, str) else value, F.lit(TRIM_CHARS))


def is_blank(value: Column | str) -> Column:
    """True when the value is null or nothing is left after trimming."""
    return F.coalesce(trimmed(value) == F.lit(""), F.lit(True))


def parse_wrapped(value: Column | str) -> Column:
    """The trimmed value parsed as ``[value, end-marker]``; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), trimmed(value), F.lit("," + _END_MARKER_JSON + "]")))


def unwrap_object(w: Column) -> Column:
    """The document inside a ``parse_wrapped`` value when it is one whole JSON object, else null."""
    whole = (F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARKER)) & F.variant_get(w, "$[2]", "variant").isNull()
    is_object = F.try_variant_get(w, "$[0]", "struct<id:variant>").isNotNull()
    return F.when(whole & is_object, F.variant_get(w, "$[0]", "variant"))


def parse_object(value: Column | str) -> Column:
    """VARIANT of the document when the trimmed value is one JSON object, else null.

    As a bare expression the parse may be repeated wherever the optimizer
    inlines it; jobs use ``with_document`` to parse each row exactly once.
    """
    return unwrap_object(parse_wrapped(value))


def with_document(df: DataFrame, value_col: str, name: str = "doc") -> DataFrame:
    """Add the parsed document (or null) as column ``name``, parsing each row once.

    The parse is the output of a one-element ``explode``: a generator is a
    barrier the optimizer does not inline through, so every later check reads
    the parsed binary value instead of parsing the text again.
    """
    tmp = df.select("*", F.explode(F.array(parse_wrapped(value_col))).alias("_wrapped"))
    return tmp.select(*[F.col(c) for c in df.columns], unwrap_object(F.col("_wrapped")).alias(name))


def _plain_number(number: Column) -> Column:
    """A number that is written as a double (``-1.25E-7``, ``100.0``), written out in digits, as decimals are."""
    part = lambda i: F.regexp_extract(number, r"^-?([0-9]+)\.([0-9]+?)0*(?:E(-?[0-9]+))?$", i)
    whole, fraction = part(1), F.when(part(2) == "0", "").otherwise(part(2))
    digits = F.concat(whole, fraction)
    point = F.length(whole) + F.coalesce(part(3).try_cast("int"), F.lit(0))
    written = (
        F.when(digits == "0", "0")
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits))))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    return F.concat(F.when(number.startswith("-") & (digits != "0"), "-").otherwise(""), written)


def canonical(doc: Column) -> Column:
    """Text that is equal for parsed documents with equal contents, to be compared or hashed.

    Key order, spacing and escapes make no difference, and numbers count by value;
    list order and the difference between null and absent stay. VARIANT sorts keys
    and writes whole numbers and decimals alike; only doubles need to be rewritten.
    The escape signs of strings are replaced, so the text itself isn't JSON.
    """
    text = F.to_json(doc)
    number = r"-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?"

    def rewritten(part: Column) -> Column:
        found = F.regexp_extract(part, number, 0)
        return F.when(found == "", part).otherwise(F.replace(part, found, _plain_number(found)))

    outside = lambda s: F.array_join(F.transform(F.split(s, ","), rewritten), ",")
    marked = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\u0001")), F.lit('\\"'), F.lit("\u0002"))
    parts = F.transform(F.split(marked, '"'), lambda s, i: F.when(i % 2 == 0, outside(s)).otherwise(s))
    return F.when(text.rlike(r"\.0[,}\]]|[0-9]E-?[0-9]"), F.array_join(parts, '"')).otherwise(marked)


def vtype(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``BIGINT``, ``STRING``, ``VOID``...), null if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_whole(v: Column, path: str, kind: str) -> Column:
    """True for a number without a fraction that fits ``kind``; digits are compared, so none is rounded away."""
    t = vtype(v, path)
    decimal = t.startswith("DECIMAL") & F.try_variant_get(v, path, "string").rlike(r"^-?[0-9]+(\.0*)?$")
    double = F.try_variant_get(v, path, "double")
    binary = ((t == "DOUBLE") | (t == "FLOAT")) & (double == F.rint(double))
    return F.coalesce(((t == "BIGINT") | decimal | binary) & F.try_variant_get(v, path, kind).isNotNull(), F.lit(False))


def is_whole_int(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a whole number within the signed 32-bit range."""
    return _is_whole(v, path, "int")


def is_whole_long(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a whole number within the signed 64-bit range."""
    return _is_whole(v, path, "bigint")


def is_number(v: Column, path: str = "$") -> Column:
    t = vtype(v, path)
    return F.coalesce((t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), F.lit(False))


def is_string(v: Column, path: str = "$") -> Column:
    return F.coalesce(vtype(v, path) == "STRING", F.lit(False))


def is_boolean(v: Column, path: str = "$") -> Column:
    return F.coalesce(vtype(v, path) == "BOOLEAN", F.lit(False))


def is_optional_string(v: Column, path: str) -> Column:
    """Absent, JSON null or a string."""
    t = vtype(v, path)
    return t.isNull() | (t == "VOID") | (t == "STRING")


def as_array(v: Column, path: str) -> Column:
    """ARRAY<VARIANT> when the value at ``path`` is a JSON array, else null."""
    return F.try_variant_get(v, path, "array<variant>")


def _all(arr: Column, pred) -> Column:
    return F.coalesce(F.forall(arr, pred), F.lit(False))


def is_valid_review(r: Column, scored: bool) -> Column:
    cond = is_string(r, "$.author")
    for name in REVIEW_STRING_FIELDS[1:]:
        cond = cond & is_string(r, f"$.{name}")
    if scored:
        cond = cond & is_whole_int(r, "$.sentiment")
    return cond


def is_valid_movie(doc: Column, scored: bool) -> Column:
    """Schema check of a parsed movie document.

    ``scored=True`` also requires a whole-number ``sentiment`` on every review.
    Unknown fields are ignored. Null ``doc`` gives false.
    """
    cond = F.lit(True)
    for name in INT_FIELDS:
        cond = cond & is_whole_int(doc, f"$.{name}")
    for name in BOOL_FIELDS:
        cond = cond & is_boolean(doc, f"$.{name}")
    for name in NUMBER_FIELDS:
        cond = cond & is_number(doc, f"$.{name}")
    for name in STRING_FIELDS:
        cond = cond & is_string(doc, f"$.{name}")
    for name in OPTIONAL_STRING_FIELDS:
        cond = cond & is_optional_string(doc, f"$.{name}")
    cond = cond & _all(as_array(doc, "$.genre_ids"), lambda g: is_whole_int(g))
    cond = cond & _all(as_array(doc, "$.comments"), lambda r: is_valid_review(r, scored))
    return F.coalesce(doc.isNotNull() & cond, F.lit(False))


def rejection_reason(doc: Column, valid: Column) -> Column:
    """Null for a valid document, ``malformed`` when not one JSON object, else ``schema``."""
    return F.when(valid, F.lit(None).cast("string")).when(doc.isNull(), F.lit("malformed")).otherwise(F.lit("schema"))


# Typed views of a document that already passed ``is_valid_movie``.


def get_int(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "int")


def get_string(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "string")


def get_genre_ids(doc: Column) -> Column:
    return F.variant_get(doc, "$.genre_ids", "array<int>")


def get_reviews(doc: Column, fields: str = "author:string,url:string,id:string,content:string,sentiment:int") -> Column:
    """The ``comments`` list as ARRAY<STRUCT<fields>>; only the named fields are decoded."""
    return F.variant_get(doc, "$.comments", f"array<struct<{fields}>>")


def review_count(doc: Column) -> Column:
    return F.size(as_array(doc, "$.comments"))
