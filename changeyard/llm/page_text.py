"""Main text of web pages, by their landmarks and by what neighbouring pages share.

Every page is compared with the page of the nearest URL path on its host: their
text lines are aligned by longest common subsequence, and the lines that both
have, such as menus and notices, are deleted.  Pages that mark their article
show what a shared line is.  Their article keeps text that other articles quote
or copy, and loses only what many pages of the host have around theirs.  A page
without such marks is compared with the nearest page that is no copy of it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, chain, groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.lineage import stored

#: Pages next to each other in URL order that are compared together, and those seen besides on each side.
RUN, MARGIN = 4096, 512
#: A page that shares more than this of its lines, frequent ones aside, with another is a copy of it.
COPY_SHARE = 0.8
#: Lines are frequent on a host if so many of its different pages have them, and this share of them.
FREQUENT_PAGES, FREQUENT_SHARE = 3, 0.2
#: Pages with more of their lines in common than this count once for that.
SAME_SHARE = 0.95

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = frozenset("head iframe noscript object script style svg template textarea title".split())
#: Elements that hold something other than the article.
ASIDE = frozenset("aside button dialog form menu nav select".split())
#: Elements that do so outside an article; inside they belong to it.
PAGE_ENDS = frozenset(("header", "footer"))
ARTICLE = frozenset(("article", "main"))
#: Elements inside an article that belong to it whatever they are called.
PARTS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: Names in ``class``, ``id`` and ``role`` of elements that hold something other than the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer menu nav navbar navigation newsletter notice popup promo related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that such names are put together with, as in ``site-footer`` or ``related-posts``.
NAME_PARTS = frozenset(
    "area articles bar block bottom box button buttons container content desktop form global group header icons inner left "
    "links list main mobile module page pages posts primary right secondary section signup site slot top unit wrap wrapper".split()
)

#: Names of the readers' comments, and words that they are put together with.
COMMENT_NAMES = frozenset("comment comments disqus".split())
COMMENT_PARTS = NAME_PARTS | frozenset("author body count item reader readers replies reply respond text thread user users".split())

#: Start tags that end an open element without an end tag: the elements, and those that such an element cannot reach out of.
_TABLE = frozenset(("table",))
_LIST_ENDS = BLOCKS - {"address", "div", "p"}
IMPLIED_ENDS = {
    "li": (frozenset(("li",)), _LIST_ENDS),
    "dt": (frozenset(("dt", "dd")), _LIST_ENDS),
    "dd": (frozenset(("dt", "dd")), _LIST_ENDS),
    "tr": (frozenset(("tr",)), _TABLE),
    "td": (frozenset(("td", "th")), _TABLE | {"tr"}),
    "th": (frozenset(("td", "th")), _TABLE | {"tr"}),
}
_PARAGRAPH = frozenset(("p",))
_PARAGRAPH_ENDS = frozenset("button table td th".split())

_OPENING = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: The rest of a tag; quotes count behind an equals sign only.
_ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+(?=>)""")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


def _names_aside(name: str) -> bool:
    """Whether a whole name says so: all its words are known, and one is more than a part of names."""
    words = _WORD.findall(name)
    return not ASIDE_NAMES.isdisjoint(words) and ASIDE_NAMES.union(NAME_PARTS).issuperset(words)


def _names_comments(name: str) -> bool:
    """The same for readers' comments, which are left out inside articles too."""
    words = _WORD.findall(name)
    return not COMMENT_NAMES.isdisjoint(words) and COMMENT_PARTS.union(COMMENT_NAMES).issuperset(words)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or (tag in PAGE_ENDS and not in_article):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    names = [name for m in _NAMES.findall(attributes) for name in "".join(m).lower().split()]
    return any(map(_names_comments, names)) or not (in_article and tag in PARTS) and any(map(_names_aside, names))


def _tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Begin and end of each tag, comment and declaration, with ``/`` for end tags, name and attributes.

    A value whose quote never closes would hide the rest of the page; from
    there on tags end at the next ``>``.  The time is linear in the length.
    """
    at, quotes = 0, True
    while opening := _OPENING.search(html, at):
        begin, start = opening.span()
        comment, closing, tag = opening.groups("")
        if comment:
            end = html.find("-->", start)
            at = len(html) if end < 0 else end + 3
        elif html.startswith(">", start):
            at = start + 1
        else:
            rest = _ATTRIBUTES.match(html, start) if quotes and tag else None
            quotes = quotes and (rest is not None or not tag)
            end = rest.end() if rest else html.find(">", start)
            if end < 0:
                return
            at = end + 1
        tag = tag.lower()
        yield begin, at, closing, tag, html[start : at - 1] if tag else ""
        if tag in UNSEEN and not closing and html[at - 2] != "/":
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.start() if close else len(html)


def text_lines(html: str) -> tuple[list[str], bool]:
    """The text of each block in page order, and whether these are the blocks of a marked article."""
    return read_page(html)[:2]


def read_page(html: str) -> tuple[list[str], bool, list[str]]:
    """The same, and every line outside the article, menus and the like included.

    An article inside an element that would be left out counts where there is
    no other and it is longer than the text outside such elements.
    """
    article: list[str] = []
    enclosed: list[str] = []
    places: list[str] = []  # for each line of the article: the element that makes it part of it
    others: list[str] = []
    outside: list[str] = []
    pending: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # tag, starts something else, starts the article
    open_names: defaultdict[str, int] = defaultdict(int)
    hidden = False  # behind the start tag of an element whose content is no text
    asides = articles = at = 0
    around = 0  # of the asides, those that the article is in

    def flush() -> None:
        line = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if line and asides == around:
            (enclosed if around else article if articles else others).append(line)
            if articles and not around:
                places.append("article" if open_names["article"] else "h1" if open_names["h1"] else "")
        if line and (asides > around or not articles):
            outside.append(line)

    def leave(names: frozenset[str]) -> None:
        """Close the innermost of the named elements and all inside it."""
        nonlocal asides, articles, around
        while True:
            name, aside, marks = open_tags.pop()
            open_names[name] -= 1
            if aside or marks:
                flush()
            asides -= aside
            articles -= marks
            if not articles:
                around = 0
            if name in names:
                return

    def leave_implied(names: frozenset[str], barriers: frozenset[str]) -> None:
        if not any(open_names[name] for name in names):
            return
        for name, _, _ in reversed(open_tags):
            if name in names:
                return leave(names)
            if name in barriers:
                return

    for begin, end, closing, tag, attributes in _tags(html):
        if hidden:
            hidden, at = False, begin
        if begin > at:
            pending.append(html[at:begin])
        at = end
        if not tag:
            continue
        if tag in UNSEEN:
            hidden = not closing and not attributes.endswith("/")
            continue
        if tag == "br":
            pending.append(" ")
        if tag in BLOCKS:
            flush()
        if not closing and tag in BLOCKS:
            if tag in IMPLIED_ENDS:
                leave_implied(*IMPLIED_ENDS[tag])
            if open_names["p"]:
                leave_implied(_PARAGRAPH, _PARAGRAPH_ENDS)
        if tag in VOID:
            continue
        if not closing:
            aside = _is_aside(tag, attributes, articles > 0)
            if aside and tag not in BLOCKS:
                flush()
            marks = tag in ARTICLE and not aside
            if marks and not articles:
                around = asides
            open_tags.append((tag, aside, marks))
            open_names[tag] += 1
            asides += aside
            articles += marks
        elif open_names[tag]:
            leave(frozenset((tag,)))
    if not hidden:
        pending.append(html[at:])
    flush()
    if not article and sum(map(len, enclosed)) > sum(map(len, others)):
        article = enclosed
    elif "article" in places and "" in places:
        # Where the main part holds an article and other things, such as teasers, the article is what has most of the text.
        own = [line for line, place in zip(article, places) if place]
        if 2 * sum(map(len, own)) > sum(map(len, article)):
            article = own
    return (article, True, outside) if article else (others, False, outside)


def common_lines(own: list[int], other: list[int]) -> list[bool]:
    """Which of ``own`` are in a longest common subsequence with ``other``.

    Only pairs of equal lines are looked at: the best sequence of each length
    is kept by the place in ``other`` where it ends.
    """
    places: dict[int, list[int]] = {}
    for at, line in enumerate(other):
        places.setdefault(line, []).append(at)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            length = bisect_left(ends, j)
            chain = (i, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[length], chains[length] = j, chain
    shared = [False] * len(own)
    chain = chains[-1] if chains else None
    while chain:
        shared[chain[0]] = True
        chain = chain[1]
    return shared


def _location(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or "").removeprefix("www."), parts.path.rstrip("/")
    except ValueError:  # brackets that hold no address
        return "", url or ""


def _path_in_common(a: str, b: str) -> int:
    """How many leading steps two paths share, then how many characters."""
    steps = next((n for n, (x, y) in enumerate(zip(a.split("/"), b.split("/"))) if x != y), 99)
    return 1000 * steps + next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _read(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, path, marked, lines, outside`` of each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_page(html.as_py() or "") for html in batch.column("html")]
            places = [_location(url.as_py()) for url in batch.column("url")]
            columns = [*batch.select(["page_id", "url"]).columns]
            columns += [pa.array([p[i] for p in places], pa.string()) for i in (0, 1)]
            columns += [pa.array([f[1] for f in found], pa.bool_()), pa.array([f[0] for f in found], pa.list_(pa.string()))]
            columns.append(pa.array([f[2] for f in found], pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "host", "path", "marked", "lines", "outside"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {page_id}, url string, host string, path string, marked boolean, lines array<string>, outside array<string>"
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def _frequent_lines(pages: list[frozenset[int]]) -> frozenset[int]:
    """Lines that many different pages of a host have."""
    counts: Counter[int] = Counter()
    different, last = 0, frozenset()
    for lines in dict.fromkeys(pages):
        if lines and len(lines & last) <= SAME_SHARE * max(len(lines), len(last)):
            counts.update(lines)
            different, last = different + 1, lines
    least = max(FREQUENT_PAGES, FREQUENT_SHARE * different)
    return frozenset(line for line, count in counts.items() if count >= least)


def shared_with_nearest(pages: list[dict]) -> Iterator[tuple[dict, list[bool]]]:
    """For each unmarked page asked about, of one host in URL order: which of its lines the nearest other page has.

    The search goes both ways, to the page with more of the path in common
    first, and passes over copies.  A copy has nearly all lines of the page
    that are not frequent on the host.  With fewer than three different pages
    no line is known to be frequent, and all of them count.
    """
    seen = [frozenset(page["outside"]) for page in pages]
    frequent = _frequent_lines(seen)
    # The next page each way with other lines, so that a row of equal pages is passed in one step.
    before, after = list(range(-1, len(pages) - 1)), list(range(1, len(pages) + 1))
    for i in range(1, len(pages)):
        if seen[i] == seen[i - 1]:
            before[i] = before[i - 1]
    for i in range(len(pages) - 2, -1, -1):
        if seen[i] == seen[i + 1]:
            after[i] = after[i + 1]
    for at, page in enumerate(pages):
        if not page["asked"] or page["marked"]:
            continue
        telling = frozenset(page["own"]) - frequent
        shared = [False] * len(page["own"])
        low, high = before[at], after[at]
        while low >= 0 or high < len(pages):
            left = _path_in_common(page["path"], pages[low]["path"]) if low >= 0 else -1
            right = _path_in_common(page["path"], pages[high]["path"]) if high < len(pages) else -1
            other = low if left >= right else high
            if left >= right:
                low = before[low]
            else:
                high = after[high]
            if seen[other] and seen[other] != seen[at] and (not telling or len(telling & seen[other]) <= COPY_SHARE * len(telling)):
                shared = common_lines(page["own"], pages[other]["outside"])
                break
        yield page, shared


def shared_with_surroundings(pages: list[dict]) -> Iterator[tuple[dict, list[bool]]]:
    """For each page asked about, of one host in URL order and all marked: which lines of its article surround others.

    These are the lines that the nearest page has outside its article, as many
    pages of the host do.
    """
    counts = Counter(line for page in pages for line in frozenset(page["outside"]))
    least = max(FREQUENT_PAGES, FREQUENT_SHARE * len(pages))
    for at, page in enumerate(pages):
        if page["asked"]:
            beside = [*pages[max(at - 1, 0) : at], *pages[at + 1 : at + 2]]
            nearest = max(beside, key=lambda other: _path_in_common(page["path"], other["path"]), default=None)
            common = common_lines(page["own"], nearest["outside"] if nearest else [])
            yield page, [shared and counts[line] >= least for shared, line in zip(common, page["own"])]


def shared_lines(read: DataFrame) -> DataFrame:
    """``page_id, version, shared`` for pages that lose lines: which ones the pages around them have too.

    ``version`` is a hash of the page's lines.  Pages are put in the order of
    host and path and compared as ``shared_with_nearest`` and
    ``shared_with_surroundings`` do.  Only hashes of lines are moved, and the
    order is cut into runs of fixed length, so a host with very many pages is
    no single task's.
    """
    hashes = lambda lines: F.transform(lines, lambda x: F.xxhash64(x))
    lines = [hashes("lines").alias("own"), hashes("outside").alias("outside")]
    hashed = read.select("page_id", "version", "host", "path", "marked", *lines)
    ordered = stored(hashed.orderBy("host", "path", "page_id")).withColumn("local", F.monotonically_increasing_id())
    part = F.shiftright("local", 33).cast("int")
    # One number for each partition turns the places within partitions into places in the whole order.
    sizes = {r["part"]: r["count"] for r in ordered.groupBy(part.alias("part")).count().collect()}
    if not sizes:
        return ordered.select("page_id", "version", F.lit(None).cast("array<boolean>").alias("shared"))
    starts = list(accumulate((sizes.get(n, 0) for n in range(max(sizes))), initial=0))
    within = F.col("local").bitwiseAND(F.lit((1 << 33) - 1))
    placed = ordered.withColumn("place", within + F.get(F.lit(starts), part)).drop("local")
    run_of = lambda place: F.floor(place / RUN).cast("long")
    place = F.col("place")
    near = F.array_distinct(F.array(run_of(place - MARGIN), run_of(place), run_of(place + MARGIN)))
    runs = placed.withColumn("run", F.explode(near))
    runs = runs.withColumn("asked", (F.col("run") == run_of(place)) & (F.size("own") > 0))

    def align(run: pa.Table) -> pa.Table:
        found = []
        for _, group in groupby(run.sort_by("place").to_pylist(), key=lambda page: page["host"]):
            pages = list(group)
            marked = [page for page in pages if page["marked"]]
            compared = [shared_with_surroundings(marked)]
            if len(marked) < len(pages):
                compared.append(shared_with_nearest(pages))
            found += [(page["page_id"], page["version"], shared) for page, shared in chain(*compared) if any(shared)]
        types = [run.schema.field("page_id").type, pa.int64(), pa.list_(pa.bool_())]
        return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)], ["page_id", "version", "shared"])

    page_id = read.schema["page_id"].dataType.simpleString()
    return runs.groupBy("run").applyInArrow(align, f"page_id {page_id}, version long, shared array<boolean>")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of every page, blocks separated by an empty line.

    Needs ``page_id``, ``url`` and ``html``.  Character references are
    decoded, white space within a block is one space.  Null and empty pages
    and pages without text give an empty text; a page alone on its host keeps
    all its lines.  Repeated rows are read each.
    """
    read = _read(pages).withColumn("version", F.xxhash64("lines"))
    shared = shared_lines(read).dropDuplicates(["page_id", "version"])
    own = F.filter("lines", lambda _, i: ~F.coalesce(F.get("shared", i), F.lit(False)))
    compared = read.select("page_id", "version", "url", "lines").join(shared, ["page_id", "version"], "left")
    return compared.select("page_id", "url", F.array_join(own, "\n\n").alias("text"))
