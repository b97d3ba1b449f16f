"""The main text of web pages: the article without what surrounds it.

A page is cut into blocks of text at its block-level elements, and two passes
classify them.  The first decides by a block's own looks: elements that are menus,
adverts, forms, comments and the like by tag, role or class are surroundings, and so is
what consists mostly of links; long blocks with the stop words of running text are text.
In the second pass the others, short or unlike prose, take the label of their nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, elements whose content is no markup, tags, and declarations.
TOKENS = re.compile(
    r"""<!--.*?(?:--!?>|\Z)"""
    r"""|<(?P<raw>script|style|title|textarea|iframe|noscript|noframes|noembed|xmp)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<rest>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</?[a-z][^<>]*+>|<[!?][^>]*+(?:>|\Z)""", re.IGNORECASE | re.DOTALL)
BLOCKS = frozenset(
    "address article aside blockquote body button canvas caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav object ol option p pre search section select summary svg table tbody "
    "td template tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a new one of their kind ends.
ONE_AT_A_TIME = frozenset("dd dt li option p td th tr".split())
EMPTY = frozenset(["hr"])
#: Surroundings by tag and by role.
OUTSIDE_TAGS = frozenset("aside button canvas dialog fieldset footer form head menu nav object option search select svg template".split())
OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Surroundings by what a class or id begins or ends with, unless it says that the page has or lacks such a part.
OUTSIDE_NAMES = re.compile(
    r"(?!(?:has|with|without|no)[-_])(?:.*[-_])?"
    r"(?:ads?|adbox|adsense|adslot|advert|advertisement|advertising|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|cookiebar|disclaimer|disqus|footer|gdpr|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo|promotion|related|replies|respond|share|sharing|sidebar|signup|"
    r"skip|social|sponsored|subscribe|toolbar|widget)(?:[-_].*)?|(?:site|top|global)?[-_]?header", re.IGNORECASE)
ATTRIBUTES = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Share of a block's characters in links from which on it is a list of links.
MOST_LINKED = 0.5
#: Words of a block that can be decided to be text, and the share of stop words that it needs.
LEAST_WORDS = 12
LEAST_STOPS = 0.1
#: Frequent short words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    "the of and to in is it that for was on are with as be at by this from or an a he his "
    "le la les des et en un une du que qui dans est pour pas sur au il ne se ce plus "
    "der die das und ist von zu den mit nicht ein eine im dem auf für sich es auch "
    "el los las de y por con para del al lo como más pero su una se "
    "il di che non per sono gli con della è i o os as do da não um uma em com no na "
    "het een van niet dat op te zijn voor met".split())
WORD = re.compile(r"\w+")


@dataclass(slots=True)
class Block:
    """A stretch of text between block-level tags."""

    scope: int
    outside: bool
    form: int
    heading: bool
    steps: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _is_outside(tag: str, rest: str, scope: int) -> bool:
    """Whether an element is surroundings by its tag or attributes; an article's own header is not."""
    if tag in OUTSIDE_TAGS or (tag == "header" and not scope):
        return True
    if not rest or tag in ("html", "body", "main"):
        return False
    for name, *values in ATTRIBUTES.findall(rest):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id"):
            if any(map(OUTSIDE_NAMES.fullmatch, value.split())):
                return True
        elif name == "role" and value.lower() in OUTSIDE_ROLES:
            return True
    return bool(re.search(r"\shidden(?=[\s=/]|$)", rest))


def blocks(page: str) -> list[Block]:
    """The blocks of a page with text in them, in order."""
    found: list[Block] = []
    # Open block-level elements: tag, number of the article around, surroundings, number of the form around.
    stack, opened = [("", 0, False, 0)], Counter()
    articles = forms = steps = breaks = at = 0
    in_link = False
    block = Block(0, False, 0, False, 0)

    def add(text: str) -> None:
        nonlocal breaks
        if text and not text.isspace():
            breaks = 0
            if in_link:
                block.linked += len(text.strip())
        block.pieces.append(text)

    def cut() -> None:
        nonlocal block
        if text := " ".join("".join(block.pieces).split()):
            block.text = text
            found.append(block)
        tag, scope, outside, form = stack[-1]
        block = Block(scope, outside, form, tag in HEADINGS, steps)

    for token in TOKENS.finditer(page):
        add(html.unescape(page[at : token.start()]))
        at = token.end()
        tag, ends = (token["tag"] or "").lower(), token["end"]
        if tag == "a":
            in_link = not ends and "href" in token["rest"].lower()
        elif tag == "br":
            block.pieces.append(" ")
            breaks += 1
            if breaks == 2:
                cut()
        elif tag in BLOCKS:
            breaks = 0
            steps += tag != "p"
            if ends:
                if opened[tag]:
                    while True:
                        last = stack.pop()[0]
                        opened[last] -= 1
                        if last == tag:
                            break
            elif tag not in EMPTY:
                if tag in ONE_AT_A_TIME and stack[-1][0] == tag:
                    stack.pop()
                    opened[tag] -= 1
                _, scope, outside, form = stack[-1]
                if tag == "form":
                    forms += 1
                    form = forms
                elif tag == "main" or (tag == "article" and not outside):
                    articles += 1
                    scope, outside = articles, False
                    form = 0
                if tag != "form":
                    outside = outside or _is_outside(tag, token["rest"], scope)
                stack.append((tag, scope, outside, form))
                opened[tag] += 1
            cut()
    add(html.unescape(page[at:]))
    cut()
    return found


def _is_text(block: Block, prose: bool) -> bool | None:
    """What a block is by itself: text, surroundings or neither; ``prose`` says that stop words tell something on this page."""
    if block.outside or block.linked > MOST_LINKED * len(block.text):
        return False
    words = WORD.findall(block.text.lower())
    if len(words) < LEAST_WORDS:
        # Scripts without spaces have few words, however long they are.
        return True if not prose and len(block.text) >= 5 * LEAST_WORDS else None
    return True if not prose or sum(map(STOP_WORDS.__contains__, words)) >= LEAST_STOPS * len(words) else None


def main_text(page: str | None, prose_share: float = LEAST_STOPS / 2) -> str:
    """The text blocks of a page's article, one a line; empty if it has none.

    White space inside a block becomes one space.  On pages with hardly any stop words, as in other languages,
    blocks are judged without them.
    """
    found = blocks(page or "")
    words = WORD.findall(" ".join([b.text for b in found if not b.outside]).lower())
    prose = sum(map(STOP_WORDS.__contains__, words)) >= prose_share * len(words)
    labels = [_is_text(b, prose) for b in found]
    # A form around most of the text is the page's frame; any other is a form with all that is in it.
    inside = Counter()
    for b, label in zip(found, labels):
        inside[b.form] += len(b.text) if label else 0
    frame = {form for form, size in inside.items() if not form or 2 * size > inside.total()}
    for i, b in enumerate(found):
        if b.form not in frame:
            b.outside, labels[i] = True, False
    return "\n".join([b.text for b, label in zip(found, _inherited(found, labels)) if label])


def _inherited(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """Labels for all blocks: undecided ones take the nearest, counted in elements between them.

    What is surroundings by its element tells nothing about its neighbours.  Inside an article only its own blocks
    count.  Without any neighbour, or any text on the whole page, undecided blocks are text.  Headings belong to what follows them.
    """
    any_text = any(labels)
    before: list[tuple[int, bool] | None] = []
    last: dict[int, tuple[int, bool]] = {}
    for b, label in zip(found, labels):
        before.append(last.get(b.scope))
        if label is not None and not b.outside:
            last[b.scope] = (b.steps, label)
    out, following = [], {}
    for b, label, earlier in zip(reversed(found), reversed(labels), reversed(before)):
        later = following.get(b.scope)
        if label is not None:
            if not b.outside:
                following[b.scope] = (b.steps, label)
        elif not any_text or not (earlier or later):
            label = True
        elif not (earlier and later):
            label = (earlier or later)[1]
        elif b.heading:
            label = later[1]
        else:
            label = earlier[1] if b.steps - earlier[0] <= later[0] - b.steps else later[1]
        out.append(label)
    return out[::-1]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages(page_id, url, html)``: its main text, empty for NULL and empty pages."""
    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(_extract, f"page_id {types['page_id']}, url {types['url']}, text string")


def extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_texts(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
