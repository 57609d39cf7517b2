"""Main text of web pages by differencing each page with its nearest neighbour.

Pages of a host share a template.  Each page is paired with the page of the same
host with other lines whose URL path is nearest, their text lines are aligned by longest common
subsequence, and shared lines go.  Markup overrules the comparison where it is
explicit: lines of an ``article`` or ``main`` element stay even if a neighbour
repeats them, and menus, adverts, forms, comments and the like go even if no
neighbour has them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.texts import blocks, stored
from sheaf.operators.relational import global_rank

# Elements that never hold main text.
_ASIDE = frozenset("nav footer aside dialog menu button select iframe object svg canvas audio video".split())
# Class names and roles that mark an element as something other than main text.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner sponsored promo nav navigation navbar menu breadcrumb breadcrumbs sidebar footer "
    "masthead cookie cookies consent notice popup modal newsletter subscribe login search share social related comment comments "
    "contentinfo complementary".split()
)
_MAIN = frozenset(("article", "main"))
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")

# Elements that an end tag or an implied end does not reach across.
_SCOPE = frozenset("table td th caption object button".split())
_TABLE = frozenset(("table",))
_BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_LISTED = (_BLOCKS | _SCOPE) - {"address", "div", "p"}
# By start tag: the open elements that it ends although their end tag is left out, and where the search for them stops.
_IMPLIED = {name: [(frozenset("p"), _SCOPE)] for name in _BLOCKS} | {
    "li": [(frozenset(("li",)), _LISTED), (frozenset("p"), _SCOPE)],
    **dict.fromkeys(("dt", "dd"), [(frozenset(("dt", "dd")), _LISTED), (frozenset("p"), _SCOPE)]),
    **dict.fromkeys(("td", "th"), [(frozenset(("td", "th")), _TABLE)]),
    "tr": [(frozenset(("tr", "caption")), _TABLE)],
    **dict.fromkeys(("thead", "tbody", "tfoot"), [(frozenset(("thead", "tbody", "tfoot", "caption")), _TABLE)]),
}
_TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())

_LINES = "row bigint, page_id bigint, url string, marked boolean, main string, lines array<string>"


def _is_aside(name: str, attributes: str, inside_main: bool) -> bool:
    if name in _ASIDE or name == ("form" if inside_main else "header"):
        return True
    if name in _MAIN and not inside_main or name in ("html", "body") or "=" not in attributes:
        return False
    values = {key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)}
    return not _ASIDE_NAMES.isdisjoint(f"{values.get('class', '')} {values.get('role', '')}".lower().split())


def _ended(elements: list[str], opened: Counter, name: str, ends: bool) -> int:
    """How many of the open ``elements``, of which ``opened`` has the number by name, stay open at a start or end tag ``name``."""
    if not ends:
        rules = _IMPLIED.get(name, ())
    elif name in _INLINE:
        rules = [((name,), _BLOCKS | _SCOPE)]
    else:
        rules = [((name,), _TABLE if name in _TABLE_PARTS else _SCOPE | {"ul", "ol"} if name == "li" else _SCOPE)]
    left = len(elements)
    for names, bounds in rules:
        if not any(opened[n] for n in names):
            continue
        for i in range(left - 1, -1, -1):
            if elements[i] in names:
                left = i
                break
            if elements[i] in bounds:
                break
    return left


def page_lines(html: str) -> tuple[list[str], list[str]]:
    """The text blocks inside and outside the main element of a page, without those that markup rules out.

    A form is left out, but not a main element inside it, nor the blocks of a page that has no text outside forms.
    """
    main: list[str] = []
    other: list[str] = []
    in_form: list[str] = []
    opened: Counter = Counter()
    held: list[str] = []
    elements: list[str] = []
    skipped, mains, at = 0, 0, 0  # skipped: the depth of the element that is left out, if any

    def close() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            (main if mains else in_form if opened["form"] else other).append(text)

    for token in _TOKEN.finditer(html):
        if not skipped:
            held.append(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if not skipped and name not in _INLINE:
            close()
        left = _ended(elements, opened, name, bool(token[2]))
        mains -= sum(e in _MAIN for e in elements[left:])
        opened.subtract(elements[left:])
        del elements[left:]
        if left < skipped:
            skipped = 0
        if token[2] or name in _VOID or token[4].endswith("/"):
            continue
        elements.append(name)
        opened[name] += 1
        if not skipped and _is_aside(name, token[4], mains > 0):
            close()
            skipped = len(elements)
        mains += name in _MAIN
    if not skipped:
        held.append(html[at:])
    close()
    return main, other or in_form


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both lists of lines.

    Equal starts and ends are taken off first.  Then every line of ``b`` updates a bit row
    over the rest of ``a``, in which a zero marks where the subsequence grows.
    """
    start, last = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while last < min(len(a), len(b)) - start and a[-1 - last] == b[-1 - last]:
        last += 1
    found = {*range(start), *range(len(a) - last, len(a))}
    common = set(a[start : len(a) - last]).intersection(b[start : len(b) - last])
    at = [i for i in range(start, len(a) - last) if a[i] in common]
    places: dict[str, int] = defaultdict(int)
    for bit, i in enumerate(at):
        places[a[i]] |= 1 << bit
    row = every = (1 << len(at)) - 1
    rows = []
    for line in b[start : len(b) - last]:
        if line in common:
            same = row & places[line]
            row = (row + same | row - same) & every
            rows.append(row)
    i, j = len(rows), len(at)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> (j - 1) & 1:
            j -= 1
            found.add(at[j])
    return found


def _parsed(pages: DataFrame) -> DataFrame:
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "html"):
                found = [page_lines(html) for html in part.column("html").to_pylist()]
                columns = [
                    *(part.column(c) for c in ("row", "page_id", "url")),
                    pa.array([bool(main) for main, _ in found]),
                    pa.array([" ".join(main) for main, _ in found], pa.string()),
                    pa.array([other for _, other in found], pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "page_id", "url", "marked", "main", "lines"])

    html = F.coalesce(pages["html"], F.lit("")).alias("html")
    rows = pages.select(F.monotonically_increasing_id().alias("row"), pages["page_id"].cast("bigint").alias("page_id"), pages["url"], html)
    return rows.mapInArrow(parse, _LINES)


def _neighbours(parsed: DataFrame) -> DataFrame:
    """``row, partner``: a page of the same host with other lines, before or after in path order, whichever path is nearer.

    Pages of a host with equal lines count as one, at the first of their paths: a copy cannot tell template from text.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:[a-zA-Z]+://[^/?#]*)?([^?#]*)", 1)
    digest = F.sha2(F.array_join("lines", "\n"), 256)
    keyed = stored(parsed.select("row", host.alias("host"), path.alias("path"), digest.alias("digest")), "page-keys")
    first = keyed.groupBy("host", "digest").agg(F.min(F.struct("path", "row")).alias("first")).select("host", "digest", "first.*")
    ranked = stored(global_rank(first, [F.asc("host"), F.asc("path"), F.asc("row")]), "pages")
    sides = []
    for step in (-1, 1):
        other = ranked.select((F.col("rank") - step).alias("rank"), F.col("host").alias("h"), F.col("path").alias("p"), F.col("row").alias("partner"))
        near = ranked.join(other, "rank").where("host = h")
        sides.append(near.select("host", "digest", F.struct(F.levenshtein("path", "p").alias("distance"), "partner").alias("side")))
    nearest = sides[0].unionByName(sides[1]).groupBy("host", "digest").agg(F.min("side")["partner"].alias("partner"))
    return keyed.join(nearest, ["host", "digest"]).select("row", "partner")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``).

    A page with an ``article`` or ``main`` element keeps the text inside it.  Any
    other page keeps the lines that its neighbour lacks.  White space in a block
    becomes one space, and blocks are joined by one.  A null or empty page, or one
    without text, gives an empty text.  A page alone on its host keeps all lines
    that markup leaves; pages without a URL count as one host.
    """
    parsed = stored(_parsed(pages), "page-lines")
    unmarked = parsed.where(~F.col("marked"))
    partner = parsed.select(F.col("row").alias("partner"), F.col("lines").alias("other"))
    pairs = unmarked.join(_neighbours(parsed), "row", "left").join(partner, "partner", "left")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for own, other in zip(batch.column("lines").to_pylist(), batch.column("other").to_pylist(), strict=True):
                shared = shared_lines(own, other or [])
                kept.append(" ".join(line for i, line in enumerate(own) if i not in shared))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(kept, pa.string())], ["page_id", "url", "text"])

    compared = pairs.select("page_id", "url", "lines", "other").mapInArrow(compare, "page_id bigint, url string, text string")
    return parsed.where("marked").select("page_id", "url", F.col("main").alias("text")).unionByName(compared)
