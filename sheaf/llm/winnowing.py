"""Document fingerprints by winnowing, in DataFrame operations only.

White space does not count.  Every run of ``gram`` other characters gets a hash.  Of
every ``window`` consecutive runs the least hash is chosen, the rightmost if several are
equal.  So two texts that share ``gram + window - 1`` characters in a row share a fingerprint, and texts
without ``gram`` characters in common share none, save for hashes that collide.  The
position of each chosen run is kept, to find the match.  Runs are short, so that texts of
a few words have several hashes too.  Long texts are worked on in overlapping stretches,
so only the chosen hashes of a text are held at once.

A text put together from the beginnings of two others takes its fingerprint from theirs:
only the few windows across the seam are hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.texts import bound

GRAM, WINDOW = 5, 4
_PLACES = 1 << 30  # no array holds more runs than fit in these 30 bits
_HASHES = ((1 << 31) - 1) * _PLACES
_STRETCH = 1 << 16


def _least_of(values: Column, reach: int) -> Column:
    """The least of every ``reach`` consecutive values, by doubling; the last ``reach - 1`` are not whole."""
    joined = 1
    while joined < reach:
        step = min(joined, reach - joined)
        values = bound(values, lambda v: F.zip_with(v, F.slice(v, step + 1, F.greatest(F.size(v), F.lit(1))), lambda a, b: F.least(a, b)))
        joined += step
    return values


def _chosen(text: Column, start: Column, whole: Column, gram: int, window: int) -> Column:
    """For every window that begins in the stretch ``text``, its least hash together with the place of that run.

    A text shorter than a window, given as a ``whole``, has the least of what runs it holds.
    """
    none = F.array().cast("array<bigint>")

    # Hash first, then the place counted from the end, so that the least value is the rightmost of equal hashes.
    def packed(run: Column, i: Column) -> Column:
        return F.xxhash64(run).bitwiseAND(F.lit(_HASHES)).bitwiseOR(F.lit(_PLACES - 1) - start - i)

    def least(runs: Column) -> Column:
        first = F.slice(_least_of(runs, window), 1, F.greatest(F.size(runs) - (window - 1), F.lit(0)))
        return F.when(F.size(runs) >= window, first).when(whole, F.array(F.array_min(runs))).otherwise(none)

    runs = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{gram}}}))."), F.lit(1))
    runs = F.when(F.char_length(text) >= gram, runs).when(whole, F.array(text)).otherwise(F.array().cast("array<string>"))
    return bound(F.transform(runs, packed), least)


def _plain(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")


def _marked(df: DataFrame, text: str, out: str, gram: int, window: int) -> DataFrame:
    """Add the chosen runs of the column ``text`` in text order as ``<out>_m``, hash and place in one number, and their hashes as ``out``."""
    df = df.withColumn("__plain", _plain(F.col(text)))
    overlapping = rf"(?s)(?=(.{{1,{_STRETCH + gram + window - 2}}})).{{1,{_STRETCH}}}"
    n = F.char_length("__plain")
    parts = F.when(n == 0, F.array().cast("array<string>")).when(n <= _STRETCH, F.array("__plain"))
    parts = parts.otherwise(F.regexp_extract_all("__plain", F.lit(overlapping), F.lit(1)))
    chosen = F.flatten(F.transform(parts, lambda part, i: _chosen(part, i * _STRETCH, i == 0, gram, window)))
    df = df.withColumn(f"{out}_m", F.array_distinct(chosen)).drop("__plain")
    return df.withColumn(out, _hashes(F.col(f"{out}_m")))


def _hashes(marks: Column) -> Column:
    return F.transform(marks, lambda m: F.shiftright(m, 30).cast("int"))


def fingerprint(df: DataFrame, text: str, out: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add the hashes of the column ``text`` in text order as ``out``, and their positions as ``<out>_at``.

    A position is the number of characters before the chosen run, without white
    space.  A text of fewer than ``gram`` characters is one run; a null, empty or
    blank text has an empty fingerprint.  Equal texts have equal fingerprints.
    Columns named ``__plain`` and ``<out>_m`` are used on the way.
    """
    positions = F.transform(f"{out}_m", lambda m: (F.lit(_PLACES - 1) - m % F.lit(_PLACES)).cast("int"))
    return _marked(df, text, out, gram, window).withColumn(f"{out}_at", positions).drop(f"{out}_m")


def likeness(a: Column, b: Column) -> Column:
    """The share of the hashes in two fingerprints that both hold; two empty ones are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def _until(marks: Column, plain: Column, gram: int, window: int) -> Column:
    """How many of ``marks`` windows choose that lie within ``plain``, the beginning of the marked text."""
    span = gram + window - 1
    last = _chosen(F.right(plain, F.lit(span)), F.char_length(plain) - span, F.lit(False), gram, window)
    return F.when(F.char_length(plain) >= span, F.array_position(marks, last[0])).otherwise(0).cast("int")


def compare_edits(texts: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Compare every text with the one after it and with an edited text that passes from the first to the second.

    ``texts`` has ``stretch, place, text, n_kept, n_taken`` and any other columns.  The text after
    one is the next of its stretch by place; the last of a stretch is only there to follow and has no row
    in the result.  An edited text holds the first ``n_kept`` characters of a text and the first
    ``n_taken`` of the one after it.  Added are ``edited``, the fingerprints ``text_print``
    and ``edited_print``, and ``near_edited`` and ``near_next``, the likeness of the text's fingerprint to
    those of the edited and the next text.  Null texts count as empty.  A stretch is held by one task, so keep it to some dozens of rows.
    """
    span = gram + window - 1
    texts = texts.withColumn("text", F.coalesce("text", F.lit(""))).repartition("stretch")
    order = Window.partitionBy("stretch").orderBy("place", "text")
    marked = _marked(texts, "text", "text_print", gram, window)
    following = {f"__next{end}": F.lead(f"text{end}").over(order) for end in ("", "_print", "_print_m")}
    pairs = marked.withColumns(following).where("__next is not null")
    pairs = pairs.withColumns({"__head": F.expr("left(text, n_kept)"), "__tail": F.expr("left(__next, n_taken)")})
    pairs = pairs.withColumns({"edited": F.concat("__head", "__tail"), "__head": _plain(F.col("__head")), "__tail": _plain(F.col("__tail"))})
    n_head, n_tail = F.char_length("__head"), F.char_length("__tail")
    pairs = pairs.withColumns(
        {
            "__from_text": _until(F.col("text_print_m"), F.col("__head"), gram, window),
            "__from_next": _until(F.col("__next_print_m"), F.col("__tail"), gram, window),
            "__seam": F.concat(F.right("__head", F.lit(span - 1)), F.left("__tail", F.lit(span - 1))),
        }
    )
    across = _chosen(F.col("__seam"), n_head - F.least(n_head, F.lit(span - 1)), n_head + n_tail < span, gram, window)
    across = F.when(F.char_length("__seam") > 0, across).otherwise(F.array().cast("array<bigint>"))
    # A run on the seam's edge may be chosen from both sides.  Places in the next text count from its own start.
    before = F.when(F.col("__from_text") > 0, F.get("text_print_m", F.col("__from_text") - 1))
    after = F.when(F.col("__from_next") > 0, F.get("__next_print_m", F.lit(0)) - n_head)
    seam = _hashes(F.array_except(across, F.array(before, after)))
    edited = F.concat(F.slice("text_print", 1, F.col("__from_text")), seam, F.slice("__next_print", 1, F.col("__from_next")))
    pairs = pairs.withColumn("edited_print", edited)
    near = {f"near_{name}": likeness(F.col("text_print"), F.col(other)) for name, other in (("edited", "edited_print"), ("next", "__next_print"))}
    return pairs.withColumns(near).drop(*following, "text_print_m", "__head", "__tail", "__from_text", "__from_next", "__seam")
