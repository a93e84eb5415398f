"""Find personal data in texts: fixed formats, and identifiers that stand in the same contexts.

E-mail and IP addresses, card and phone numbers are found by their format. They
then seed a bootstrap: the words beside them, with the exact shape of a value or
only its loose form, are lexical patterns; patterns and the values that they hold
form a graph, scored in rounds; values in high-confidence patterns count as
identifiers too, such as "jo at example.com" where e-mail addresses usually stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL, _DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"


def _from_start(chars: str) -> str:
    """Where a run of these characters begins, or where the last match ended: keeps long runs linear."""
    return rf"(?:(?<!{chars})|\G)"


#: Formats by kind. Possessive quantifiers keep the matches the same and the search free of backtracking.
FORMATS = {
    "email": rf"{_from_start(_LOCAL)}{_LOCAL}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++",
    "ip": rf"{_from_start('[0-9]')}[0-9]++(?:\.[0-9]++){{3}}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Other tokens that may be identifiers: letters, digits and a few signs, with a digit, six characters or more.
CANDIDATE = r"(?<![A-Za-z0-9_/-])[A-Za-z_/-]*+[0-9][A-Za-z0-9_/-]{5,}+"
_AT, _DOT = r"(?i:\x20at\x20|\x20?[(\[]at[)\]]\x20?)", r"(?i:\.|\x20dot\x20|\x20?[(\[]dot[)\]]\x20?)"
#: Forms that identifiers take when they miss their format: spelled-out or local addresses, version 6 or masked ones, numbers in groups.
LOOSE = {
    "email": rf"{_from_start(_LOCAL)}{_LOCAL}++(?:@{_DOMAIN}++|{_AT}{_DOMAIN}++{_DOT}{_DOMAIN}++)(?:{_DOT}{_DOMAIN}++)*+",
    "ip": r"(?<![A-Za-z0-9:.])(?:[0-9]{1,3}+(?:\[?\.\]?[0-9xX*]{1,3}+){2,}+|(?=:*[0-9A-Fa-f])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+)(?![A-Za-z0-9:])",
    "number": r"(?<![A-Za-z0-9_/+.-])\(?[0-9]{1,5}+\)?+(?:[\x20./-]{1,2}+\(?[0-9]{2,5}+\)?+){1,5}+(?![A-Za-z0-9_/-])",
}
#: Parts that a text must hold for a match of the formats and forms above. They begin with a character that few texts hold, so
#: most texts are passed over at little cost. A card has 14 digits or more.
NEEDED = {
    "ip": r"\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){13}",
    "candidate": r"[0-9][A-Za-z0-9_/-]{5}",
    "spelled_email": rf"[\x20(\[][aA][tT][\x20)\]]\x20?{_DOMAIN}++{_DOT}{_DOMAIN}",
    "loose_ip": r"\.\]?[0-9xX*]{1,3}\[?\.\]?[0-9xX*]",
    "ip_v6": r":[0-9A-Fa-f]{0,4}:",
    "number": r"[0-9]\)?[\x20./-]{1,2}\(?[0-9]{2}",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
SPAN = "array<struct<start:int,end:int,value:string>>"
NAMED = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
#: A pattern needs so many different seeds, and this share of its values must be known identifiers.
LEAST_SEEDS, CONFIDENCE = 5, 0.9
#: Where the neighbouring word lies within so many characters, no more are searched for it.
NEAR = 24


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points (end exclusive).

    The gaps between matches come from splitting at the same pattern, so a
    match starts where the gaps and matches before it end.
    """
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).cast(SPAN).alias("found"))

    return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, add, lambda state: state["found"])


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        d = F.substr(digits, i, F.lit(1)).cast("int") * (1 + (F.length(digits) - i) % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a match of this kind must fulfil besides its format."""

    def valid(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        if kind == "ip":
            return span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
        if kind == "card":
            return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False))
        if kind == "phone":
            return F.length(digits).between(10, 15)
        return F.lit(True)

    return valid


def _named(kind: str | None) -> Callable[[Column], Column]:
    """A span with its kind; ``rank`` orders the kinds of spans that start together."""
    rank = KINDS.index(kind) + 1 if kind else None
    name = F.lit(kind).cast("string")
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).cast("int").alias("rank"), s["end"].alias("end"), name.alias("kind"), s["value"].alias("value")
    )


def find_formats(docs: DataFrame) -> DataFrame:
    """Add one array column of spans per kind. Only texts that hold what a kind needs are searched for it; a null text has none."""
    text = F.col("text")
    may_hold = {"email": text.contains("@"), "ip": text.rlike(NEEDED["ip"]), "card": text.rlike(NEEDED["card"]), "phone": text.contains("+")}
    found = docs
    for kind in KINDS:
        spans = F.filter(_matches(text, FORMATS[kind]), _valid(kind))
        found = found.withColumn(kind, F.coalesce(F.when(may_hold[kind], spans), F.array().cast(SPAN)))
    return found


def _candidates() -> Column:
    """Spans of the text that may be identifiers, by their characters or by a loose form."""
    text = F.col("text")
    digits = lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
    spans = [
        F.when(text.rlike(NEEDED["candidate"]), _matches(text, CANDIDATE)),
        F.when(text.contains("@") | text.rlike(NEEDED["spelled_email"]), _matches(text, LOOSE["email"])),
        F.when(text.rlike(NEEDED["loose_ip"]) | (text.contains(":") & text.rlike(NEEDED["ip_v6"])), _matches(text, LOOSE["ip"])),
        F.when(text.rlike(NEEDED["number"]), F.filter(_matches(text, LOOSE["number"]), lambda s: digits(s).between(7, 15))),
    ]
    return F.array_distinct(F.concat(*[F.coalesce(s, F.array().cast(SPAN)) for s in spans]))


def _form() -> Column:
    """The loose form of a value, whether its format was met or not."""
    value = F.col("value")
    email = (F.col("kind") == "email") | value.rlike(rf"@|{_AT}")
    ip = (F.col("kind") == "ip") | (F.col("kind").isNull() & value.rlike(rf"^{LOOSE['ip']}$"))
    return F.when(email, "email").when(ip, "ip").when(~value.rlike("[A-Za-z]"), "number").otherwise("other")


def _neighbour(near: Column, far: Column, pattern: str, whole: Column) -> Column:
    """The word that a pattern finds in ``near``, or in all of ``far`` where the word may go on or lie farther off."""
    return F.when(whole | near.rlike(pattern.format(r"[\W\d_]")), F.regexp_extract(near, pattern.format(""), 1)).otherwise(F.regexp_extract(far, pattern.format(""), 1))


def _in_context(found: DataFrame) -> DataFrame:
    """Each identifier and each candidate of the texts with its lexical patterns; kind is null for candidates."""
    free = F.filter(_candidates(), lambda s: ~F.exists("base", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    free = F.coalesce(F.transform(free, _named(None)).cast(NAMED), F.array().cast(NAMED))
    # Exploded as an expression: as a column, it would be computed a second time by a filter for texts without spans.
    lowered = found.withColumn("lower", F.lower("text"))
    rows = lowered.select("doc_id", "lower", F.explode(F.concat("base", free)).alias("s")).select("doc_id", "lower", "s.*")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "0"), "[A-Z]+", "A"), "[a-z]+", "a")
    text, start, end = F.col("lower"), F.col("start"), F.col("end")
    before = F.substr(text, F.greatest(start - NEAR, F.lit(0)) + 1, F.least(start, F.lit(NEAR)))
    left = _neighbour(before, F.substr(text, F.lit(1), start), r"{}(?<![^\W\d_])([^\W\d_]++[\W\d_]*+)$", start <= NEAR)
    right = _neighbour(F.substr(text, end + 1, F.lit(NEAR)), F.substr(text, end + 1), r"^([\W\d_]*+[^\W\d_]++){}", F.length(text) - end <= NEAR)
    words = rows.select("doc_id", "kind", "start", "end", "value", left.alias("<"), right.alias(">"), shape.alias("shape"), _form().alias("form"))
    exact = [F.concat(F.lit(side), side, F.lit("|"), "shape") for side in "<>"]
    loose = [F.when(F.col(side) != "", F.concat(F.lit(side), side, F.lit("|"), "form")) for side in "<>"]
    patterns = F.array_compact(F.array(*exact, *loose))
    return words.select("doc_id", "kind", "start", "end", F.lower("value").alias("value"), patterns.alias("patterns"))


def discover(contexts: DataFrame) -> DataFrame:
    """Spans (doc_id, kind, start, end) of candidates that trusted patterns hold.

    Rounds go on until one finds nothing new. Each scores a pattern by the share of its different values that are
    known identifiers of a kind, and a value by its best pattern; values of
    trusted patterns are known in the next round. Counting different values, not
    rows, keeps copied documents from making a pattern look sure.
    """
    edges = contexts.select("kind", "value", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(F.max("kind").alias("kind")).checkpoint()
    known = edges.where("kind is not null").groupBy("value").agg(F.min("kind").alias("known"))
    while True:
        scored = edges.join(known, "value", "left").groupBy("pattern", "known").count()
        total = scored.groupBy("pattern").agg(
            F.sum("count").alias("n"), F.max(F.when(F.col("known").isNotNull(), F.struct("count", "known"))).alias("best")
        )
        trusted = total.where((F.col("best.count") >= LEAST_SEEDS) & (F.col("best.count") >= CONFIDENCE * F.col("n")))
        trusted = trusted.select("pattern", F.col("best.known").alias("known"), (F.col("best.count") / F.col("n")).alias("score"))
        reached = edges.join(trusted, "pattern").groupBy("value").agg(F.max_by("known", F.struct("score", "known")).alias("known"))
        new = reached.join(known, "value", "left_anti").checkpoint()
        if new.isEmpty():
            break
        known = known.unionByName(new)
    rows = contexts.where("kind is null").select("doc_id", "start", "end", "value", F.explode("patterns").alias("pattern"))
    return rows.join(trusted, "pattern").groupBy("doc_id", "start", "end", "value").agg(F.max_by("known", F.struct("score", "known")).alias("kind"))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Add to the documents one array of spans per kind and ``spans``, all of them in order.

    ``spans`` holds structs (start, rank of the kind, end, kind, value), the
    discovered ones included, ``base`` only those found by format. Rows that share a doc_id share what is discovered in them.
    """
    found = find_formats(docs).withColumn("base", F.array_sort(F.concat(*[F.transform(k, _named(k)) for k in KINDS])).cast(NAMED))
    contexts = _in_context(found.select("doc_id", "text", "base")).checkpoint()
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("rank")
    more = discover(contexts).groupBy("doc_id").agg(F.collect_set(F.struct("start", rank, "end", "kind", "value")).alias("more"))
    inside = lambda s, o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (o["end"] - o["start"] > s["end"] - s["start"])
    whole = F.filter("more", lambda s: ~F.exists("more", lambda o: inside(s, o)))
    every = F.array_sort(F.concat("base", F.coalesce(whole.cast(NAMED), F.array().cast(NAMED))))
    return found.join(more, "doc_id", "left").withColumn("spans", every).drop("more")


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """The documents with each identifier replaced by its kind in brackets; overlapping ones by the first. Null texts stay."""
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")], F.lit(0)).alias("others")
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(s: Column, span: Column) -> Column:
        upto = F.concat(s["text"], F.substr("text", s["at"] + 1, span["start"] - s["at"]), F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        fresh = span["start"] >= s["at"]
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.when(fresh, upto).otherwise(s["text"]).alias("text"))

    rest = lambda s: F.concat(s["text"], F.substr("text", s["at"] + 1, F.length("text")))
    masked = F.when(F.size("spans") > 0, F.aggregate("spans", state, cut, rest)).otherwise(F.col("text"))
    kept = {"doc_id": F.col("doc_id"), "text": masked.alias("text")}
    return find_identifiers(docs.select("doc_id", "text", others)).select(*[kept.get(c, F.col("others")[c].alias(c)) for c in docs.columns])


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_identifiers(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
