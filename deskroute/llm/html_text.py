"""Main text of web pages: what a page's markup sets apart goes, and what its whole site repeats."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.session import run_dir

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?
    |<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-zA-Z][^>]*+>
    |[^<]++|<""",
    re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements whose name alone says that they aren't part of the article.
ASIDE = set(
    "aside button canvas dialog embed footer form head iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Words in an element's class, id or role that say the same, unless they tell what it has or lacks.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|"
    r"alert|popup|modal|overlay|newsletter|subscribe|signup|login|sidebar|aside|widget|menu|nav|navbar|navigation|"
    r"breadcrumbs?|pagination|footer|masthead|topbar|toolbar|share|sharing|social|related|recommended|comments?|"
    r"disqus|replies|complementary|contentinfo|search|skip)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: A new element of the first kind ends an open one of the second, up to the nearest of the third.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


@dataclass
class _Element:
    tag: str
    parent: int
    aside: bool
    article: bool
    #: Whether a name sets it apart, and how many such elements it lies in, itself included.
    named: bool = False
    depth: int = 0
    parts: list[str] = field(default_factory=list)
    subtree: int = 0


def _open_sibling(stack: list[_Element], tag: str) -> int | None:
    """Place in the stack of an element that the start of ``tag`` ends, if any."""
    ends, within = _SIBLINGS.get(tag, ({"p"}, BLOCKS - {"p"}) if tag in BLOCKS else (set(), set()))
    for at in range(len(stack) - 1, 0, -1) if ends else ():
        if stack[at].tag in ends:
            return at
        if stack[at].tag in within:
            return None
    return None


class Page:
    """A parsed page: its text blocks, and a hash of each block element's whole subtree."""

    def __init__(self, source: str | None) -> None:
        self.elements = [_Element("", -1, False, False)]
        self.blocks: list[tuple[str, int]] = []
        self._stack, self._places, self._text = [self.elements[0]], [0], []
        source, at = source or "", 0
        while at < len(source):
            token = _TOKEN.match(source, at)
            at = token.end()
            tag = (token["tag"] or "").lower()
            if not tag:
                if source[token.start()] != "<" or token.end() - token.start() == 1:
                    self._text.append(token[0])
            elif token["close"]:
                self._end(tag)
            else:
                self._start(tag, token["attributes"])
                if tag in RAW:
                    end = re.compile(rf"</{re.escape(tag)}\b", re.IGNORECASE).search(source, at)
                    at = end.start() if end else len(source)
        self._close(0)
        self._apply_names()

    def _apply_names(self) -> None:
        """Set aside what only its name sets apart, but never what holds the article.

        The article is every ``article`` element without such a name, else the text in
        ``main``, else all text. If it lies within such elements only, those around its
        outermost parts stay, and so does the text beside them.
        """
        texts = [at for _, at in self.blocks]
        found = [at for at, e in enumerate(self.elements) if e.tag == "article" and e.parts and not (e.aside or e.named)]
        found = found or [at for at in texts if self.elements[at].article] or texts
        least = min((self.elements[at].depth for at in found), default=0)
        around: set[int] = set()
        for at in found if least else ():
            while self.elements[at].depth <= least and at > 0 and at not in around:
                around.add(at)
                at = self.elements[at].parent
        for at, element in enumerate(self.elements[1:], 1):
            named = element.named and at not in around
            element.aside = element.aside or named or self.elements[element.parent].aside
        self.blocks = [(text, at) for text, at in self.blocks if not self.elements[at].aside]
        self._article_apart = not around

    def _flush(self) -> None:
        """End the current block of text, in the innermost open element."""
        text = " ".join(html.unescape("".join(self._text)).split())
        self._text = []
        if text:
            self._stack[-1].parts.append(text)
            if not self._stack[-1].aside:
                self.blocks.append((text, self._places[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        sibling = _open_sibling(self._stack, tag)
        if sibling is not None:
            self._close(sibling)
        if tag == "br":
            self._text.append(" ")
        names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""
        parent = self._stack[-1]
        aside = parent.aside or tag in ASIDE or (tag == "header" and not parent.article)
        named = not aside and tag not in ("html", "body", "main") and bool(ASIDE_NAMES.search(names))
        if named and tag == "article":
            # Comments and teasers can be articles, too, but only within other parts.
            named = parent.depth > 0 or any(element.tag == "article" for element in self._stack)
        article = parent.article or tag == "main" or (tag == "article" and not named)
        own = tag in BLOCKS or named or aside != parent.aside
        if own:
            self._flush()
        if tag not in VOID:
            # Inline elements stay within the block around them, but are tracked to find their end.
            self.elements.append(_Element(tag, self._places[-1], aside, article, named, parent.depth + named))
            self._stack.append(self.elements[-1])
            self._places.append(len(self.elements) - 1 if own else self._places[-1])

    def _end(self, tag: str) -> None:
        for at in range(len(self._stack) - 1, 0, -1):
            if self._stack[at].tag == tag:
                self._close(at)
                return
        if tag in BLOCKS:
            self._flush()

    def _close(self, to: int) -> None:
        """Close open elements down to the given place in the stack."""
        while len(self._stack) > to:
            element = self._stack[-1]
            outside = self._stack[-2].aside if len(self._stack) > 1 else False
            if element.tag in BLOCKS or element.named or element.aside != outside or len(self._stack) == 1:
                self._flush()
            self._stack.pop()
            self._places.pop()
            if element.parts:
                content = "\x1f".join((element.tag, *element.parts))
                element.subtree = xxhash.xxh64_intdigest(content.encode("utf-8", "surrogatepass")) - (1 << 63)
                if self._stack:
                    self._stack[-1].parts.append(str(element.subtree))

    def subtrees(self) -> list[int]:
        """Distinct hashes of the block elements that hold text and aren't set apart by markup."""
        return sorted({e.subtree for e in self.elements[1:] if e.parts and not e.aside and e.tag in BLOCKS})

    def text(self, templates: frozenset[int] | set[int] = frozenset()) -> str:
        """The article's blocks, one to a line, without any subtree in ``templates``.

        Without an ``article`` or ``main`` element that has text, or if its place in the page
        is in doubt, all other blocks count.
        """
        dropped = []
        for element in self.elements:
            dropped.append((element.parent >= 0 and dropped[element.parent]) or element.subtree in templates)
        kept = [(text, at) for text, at in self.blocks if not dropped[at]]
        inside = [text for text, at in kept if self.elements[at].article]
        return "\n".join(inside if inside and self._article_apart else [text for text, _ in kept])


def _subtree_rows(batches):
    for batch in batches:
        keys, sites, sections, contents, hashes = [], [], [], [], []
        for key, site, section, source in zip(*(batch.column(i).to_pylist() for i in range(4))):
            page = Page(source)
            found = page.subtrees()
            content = xxhash.xxh64_intdigest(page.text().encode("utf-8", "surrogatepass")) - (1 << 63)
            keys += [key] * len(found)
            sites += [site] * len(found)
            sections += [section] * len(found)
            contents += [content] * len(found)
            hashes += found
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys, batch.schema.field(0).type),
                pa.array(sites, pa.string()),
                pa.array(sections, pa.string()),
                pa.array(contents, pa.int64()),
                pa.array(hashes, pa.int64()),
            ],
            names=["page", "host", "section", "content", "subtree"],
        )


def page_templates(pages: DataFrame, id_column: str, least_pages: int, least_share: float) -> DataFrame:
    """Subtrees of each page that recur across its host or section: ``page`` and ``templates``.

    A section is the first folder of a host's addresses, as large hosts differ from one to the
    next. A subtree is a template if it stands in at least ``least_pages`` different pages of
    the host or section and in ``least_share`` of them. Copies of one page count as one, so an article that
    was published many times isn't taken for a template. Pages without a host have none.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    host = F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    folder_name = F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*(/[^/?#]+/)", 1)
    rows = pages.select(
        F.col(id_column).alias("page"), host.alias("host"), F.concat(host, folder_name).alias("section"), "html"
    ).where("host != ''")
    subtrees = rows.mapInArrow(_subtree_rows, f"page {kind}, host string, section string, content long, subtree long")
    folder = run_dir(pages.sparkSession, "page-subtrees")
    subtrees.write.parquet(f"{folder}/subtrees")
    subtrees = pages.sparkSession.read.parquet(f"{folder}/subtrees")

    def recurring(within: str) -> DataFrame:
        sizes = subtrees.select(within, "content").distinct().groupBy(within).agg(F.count("*").alias("pages"))
        spread = subtrees.select(within, "subtree", "content").distinct().groupBy(within, "subtree").agg(F.count("*").alias("n"))
        spread = spread.where(F.col("n") >= least_pages).join(sizes, within).where(F.col("n") >= least_share * F.col("pages"))
        return subtrees.join(spread, [within, "subtree"]).select("page", "subtree")

    both = recurring("host").unionByName(recurring("section"))
    found = both.groupBy("page").agg(F.collect_set("subtree").alias("templates"))
    # Written down, its size is known, and Spark sends it to the pages instead of moving them if it is small.
    found.write.parquet(f"{folder}/templates")
    return pages.sparkSession.read.parquet(f"{folder}/templates")


def main_text(pages: DataFrame, id_column: str = "page_id", least_pages: int = 5, least_share: float = 0.5) -> DataFrame:
    """Extract the main text of every page (``url``, ``html``), adding the column ``text``.

    Menus, headers, footers, adverts, forms, comments and the like are known by their markup;
    notices and other parts without telling markup by recurring across their host or section
    (see :func:`page_templates`). Blocks of text are joined by a line break, and white space
    within a block is one space. Null or empty html gives an empty text; every row stays.
    """

    @F.arrow_udf("string")
    def extracted(sources: pa.Array, templates: pa.Array) -> pa.Array:
        rows = zip(sources.to_pylist(), templates.to_pylist())
        return pa.array([Page(source).text(set(found or ())) for source, found in rows], pa.string())

    templates = page_templates(pages, id_column, least_pages, least_share).withColumnRenamed("page", "_page")
    joined = pages.withColumnRenamed("text", "_text").join(templates, F.col(id_column) == F.col("_page"), "left")
    columns = [c for c in pages.columns if c != "text"]
    return joined.withColumn("text", extracted("html", "templates")).select(*columns, "text")
