"""Removal of personal data and of the terms that give it away, in DataFrame operations only.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A reader may
still recognise whom a removed address belongs to by the words around it, such as a
name that never occurs elsewhere.  So the corpus tells how much each term near an
entity reveals of it: the information that both share (how much more often they occur
in one document than by chance) as a part of the information in the entity.  A term
that reveals nearly all is removed, one that reveals much is replaced by its kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.texts import bound, stored

# Possessive, and tried only where a run begins or a match has just ended, so that long runs cost no second look.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A word of letters between white space or punctuation, so no part of an address.
_WORD = r"(?<=[\s\"'(\[])\p{L}[\p{L}'-]++(?=[\s.,;:!?\"')\]])"

NEAR = 120  # characters before and after an entity in which terms are weighed
CONTEXTS = 3  # different surroundings in which a term must meet an entity
GENERALISED, REMOVED = 0.8, 0.95

SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string,reveals:double>>"
_PLACED = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"
_PART = 256  # array elements joined up at once
_CHUNK = 1024  # characters
_BUCKETS = 1 << 20


def _running(values: Column, joined: Callable[[Column, Column], Column]) -> Column:
    """Running totals (or maxima) of an array of whole numbers that is not empty.

    Arrays grow by copying, so this works on short parts and then adds what came before each.
    """

    def along(items: Column, value: Callable[[Column], Column]) -> Column:
        zero = F.array(F.lit(0).cast("bigint"))
        return F.aggregate(items, zero, lambda done, item: F.array_append(done, joined(F.element_at(done, -1), value(item))))

    def whole(parts: Column) -> Column:
        before = along(parts, lambda part: F.element_at(part, -1))
        return F.flatten(F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda part, b: F.transform(part, lambda v: joined(b, v))))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_PART))
    return bound(F.transform(starts, lambda s: F.slice(along(F.slice(values, s, _PART), lambda v: v), 2, _PART)), whole)


def _placed(text: Column, pattern: str, matches: Column) -> Column:
    """The ``matches`` of ``pattern`` in ``text`` with their places in characters and the text near them.

    Splitting at the same pattern gives the gaps, and the lengths of gaps and matches add up to the places.
    """

    def place(gaps: Column) -> Column:
        n = F.size(matches)
        ends = _running(F.zip_with(F.slice(gaps, 1, n), matches, lambda gap, m: (F.char_length(gap) + F.char_length(m)).cast("bigint")), lambda a, b: a + b)

        def span(end: Column, i: Column) -> Column:
            value, before, after = F.get(matches, i), F.get(gaps, i), F.get(gaps, i + 1)
            return F.struct(
                (end - F.char_length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                F.substring(F.when(i == 0, F.concat(F.lit(" "), before)).otherwise(before), -NEAR, NEAR).alias("before"),
                F.substring(F.when(i == n - 1, F.concat(after, F.lit(" "))).otherwise(after), 1, NEAR).alias("after"),
            )

        return F.transform(ends, span)

    return F.when(F.size(matches) > 0, bound(F.split(text, pattern, -1), place)).otherwise(F.array().cast(_PLACED))


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z")
    digits = F.regexp_replace(value, "[^0-9]", "")
    length = F.char_length(digits)
    return length.between(9, 15) if kind == "phone" else F.when(length.between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)


def _of_kind(kind: str, pattern: str) -> Column:
    """The valid matches of one kind as ``start, kind, end, value, before, after``."""
    valid = F.filter(_placed(F.col("text"), pattern, F.col(f"__{kind}")), lambda s: _valid(kind, s["value"]))
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), number, *(s[name].alias(name) for name in ("end", "value", "before", "after"))))


def _entities(texts: DataFrame) -> DataFrame:
    """Add ``found``, the personal data of each text in order of place."""
    for kind, pattern in PATTERNS.items():
        texts = texts.withColumn(f"__{kind}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    found = F.concat(*[_of_kind(kind, pattern) for kind, pattern in PATTERNS.items()])
    return texts.withColumn("found", F.array_sort(found)).drop(*[f"__{kind}" for kind in PATTERNS])


def _near_terms(found: DataFrame) -> DataFrame:
    """``row, entity, term, start, end, value, context`` of every word near an entity."""
    each = found.select("row", F.explode("found").alias("e"))
    sides = F.array(
        F.struct(F.col("e.before").alias("near"), (F.col("e.start") - F.char_length("e.before")).alias("offset")),
        F.struct(F.col("e.after").alias("near"), F.col("e.end").alias("offset")),
    )
    context = F.xxhash64("e.before", "e.after").alias("context")
    near = each.select("row", F.lower(F.translate("e.value", " -()", "")).alias("entity"), context, F.explode(sides).alias("side")).select("*", "side.*")
    near = near.withColumn("words", F.regexp_extract_all("near", F.lit(_WORD), F.lit(0)))
    words = near.select("row", "entity", "context", "offset", F.explode(_placed(F.col("near"), _WORD, F.col("words"))).alias("w"))
    start, end = ((F.col("offset") + F.col(f"w.{side}")).alias(side) for side in ("start", "end"))
    return words.select("row", "entity", F.lower("w.value").alias("term"), start, end, "w.value", "context")


def _revealing(terms: DataFrame, texts: DataFrame, n_rows: int) -> DataFrame:
    """``entity, term, reveals`` of the terms that reveal at least GENERALISED of an entity."""
    met = terms.groupBy("entity", "term").agg(F.count_distinct("row").alias("together"), F.count_distinct("context").alias("contexts"))
    met = stored(met.where(F.col("contexts") >= CONTEXTS), "terms-near-entities")
    # Words in none of these buckets, at most 2^20, are left out before they are counted.
    bucket = F.pmod(F.xxhash64("term"), F.lit(_BUCKETS)).cast("int").alias("bucket")
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat(F.lit(" "), "text", F.lit(" "))), F.lit(_WORD), F.lit(0)))
    spread = texts.select(F.explode(words).alias("term")).withColumn("bucket", bucket)
    spread = spread.join(F.broadcast(met.select(bucket).distinct()), "bucket", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("spread"))
    known = terms.groupBy("entity").agg(F.count_distinct("row").alias("rows"))
    n = F.lit(float(n_rows))
    shared = F.log(n * F.col("together") / (F.col("spread") * F.col("rows")))
    reveals = F.when(F.col("rows") < n, shared / F.log(n / F.col("rows"))).otherwise(0.0)
    return met.join(known, "entity").join(spread, "term").select("entity", "term", reveals.alias("reveals")).where(F.col("reveals") >= GENERALISED)


def find_personal_data(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs`` (``doc_id, text``), and ``text`` if asked for.

    A span is ``start, kind, end, value, reveals``, in characters, end exclusive, in order
    of place; ``kind`` is a position in KINDS and ``reveals`` is null but for terms.
    Spans of different kinds may overlap.  A null or empty text has none.  Rows that
    repeat an id are judged one by one, and copies of a text are no further evidence
    against a term.
    """
    text = F.coalesce(docs["text"], F.lit("")).alias("text")
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), text)
    rows = _entities(texts.withColumn("row", F.monotonically_increasing_id()))
    found = stored(rows if with_text else rows.drop("text"), "personal-data")
    terms = stored(_near_terms(found), "near-terms")
    telling = terms.join(_revealing(terms, texts, found.count()), ["entity", "term"])
    telling = telling.groupBy("row", "start", "end", "value").agg(F.max("reveals").alias("reveals"))
    span = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "value", "reveals")
    by_row = telling.groupBy("row").agg(F.collect_list(span).cast(SPANS).alias("terms"))
    base = F.transform("found", lambda s: F.struct(s["start"], s["kind"], s["end"], s["value"], F.lit(None).cast("double").alias("reveals")))
    spans = F.array_sort(F.concat(base.cast(SPANS), F.coalesce("terms", F.array().cast(SPANS)))).alias("spans")
    return found.join(by_row, "row", "left").select("doc_id", spans, *(["text"] if with_text else []))


def described(spans: Column) -> Column:
    """``spans`` as text: ``kind:start:end``, joined by commas."""
    name = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def sanitise(docs: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` with personal data replaced by its kind, such as ``[EMAIL]``.

    Terms that reveal an entity are removed, or replaced by ``[NAME]`` or ``[WORD]``.
    Where spans overlap, the first one gives the replacement.
    """
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in PATTERNS])

    def label(s: Column) -> Column:
        kind = F.when(s["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
        return F.when(s["reveals"].isNull(), F.get(labels, s["kind"])).when(s["reveals"] < REMOVED, kind).otherwise("")

    def cut(start: Column, end: Column) -> Column:
        """Characters from ``start`` to ``end``, by way of chunks, as looking for a place in a long text takes long."""
        first = F.floor(start / _CHUNK).cast("int")
        n = F.floor((end - 1) / _CHUNK).cast("int") - first + 1
        piece = F.array_join(F.slice("chunks", first + 1, n), "")
        return F.when(end > start, F.substring(piece, (start % _CHUNK + 1).cast("int"), (end - start).cast("int"))).otherwise("")

    def spliced(reached: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(reached, i - 1)).otherwise(0)
            return F.concat(cut(done, s["start"]), F.when(s["end"] > done, label(s)).otherwise(""))

        rest = cut(F.element_at(reached, -1), F.char_length("text").cast("bigint"))
        return F.concat(F.array_join(F.transform("spans", part), ""), rest)

    found = find_personal_data(docs, with_text=True)
    found = found.withColumn("chunks", F.when(F.size("spans") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))))
    text = F.when(F.size("spans") > 0, bound(_running(F.col("spans.end"), F.greatest), spliced)).otherwise(F.col("text"))
    return found.select("doc_id", text.alias("text"), "spans")
