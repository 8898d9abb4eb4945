"""Main text of web pages, found by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text that no block-level tag interrupts. Each block has
features of its ancestors' tags, of the words in their class and id names, and of its text. The
field weighs them together with how labels follow each other, and the Viterbi path says which
blocks are main text. It learns from labelled pages: HTML in which the attribute ``data-main`` marks main elements.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import map_texts, read_table

TRAINING_PAGES = 300  # of the corpus, from which labelled pages are made
STRETCH = 60  # blocks; longer labelled pages are learnt from in stretches

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z][^>]*(?:>|\Z)", re.DOTALL
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|aria-label|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page. Those of the first kind hold no tags and reach to their
# end tag; the others hold elements, so a missing end tag is made up for by the end of what they stand in.
RAW = frozenset("script style noscript title textarea iframe".split())
HIDDEN = frozenset("template svg object select option canvas annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none".split()
)
# An opening tag of the first kind ends an open element of the second.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
CLOSED_BY |= {"option": {"option"}, "optgroup": {"option", "optgroup"}}

TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "table", "ul", "ol", "figure", "button", "head")
OWN_TAGS = ("p", "h1", "h2", "h3", "li", "div", "td", "blockquote", "pre", "dd", "figcaption", "section", "body")
# Opening tags that no drawing has: they end an open <svg>, unless they stand in a part of it that may hold HTML.
NOT_DRAWN = (INLINE | {*TAGS, *OWN_TAGS, "h4", "h5", "h6", "dl", "dt", "hr"}) - {"a", "font"}
HTML_IN_SVG = frozenset(("foreignobject", "desc"))
# Words in class, id and role names that hint at what an element is for.
HINTS = {
    "main": "article content post entry story body main text prose",
    "menu": "nav menu navigation breadcrumb breadcrumbs tabs toc pagination pager skip",
    "side": "sidebar side aside widget rail related recommended trending popular more",
    "top": "header masthead banner top logo toolbar",
    "end": "footer foot bottom copyright legal colophon",
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay privacy warning",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion adsense",
    "talk": "comment comments reply replies discussion disqus respond reviews",
    "form": "form newsletter subscribe signup login search contact",
    "share": "share sharing social follow tags byline meta author",
}
_HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}
FEATURES = (
    ["any", "first", "last"]
    + [f"in {t}" for t in TAGS]
    + [f"is {t}" for t in (*OWN_TAGS, "other")]
    + [f"named {h}" for h in HINTS]
    + [f"links {i}" for i in range(4)]
    + [f"length {i}" for i in range(5)]
    + ["sentence", "copyright", "same parent"]
)
_AT = {name: i for i, name in enumerate(FEATURES)}


@dataclass
class Block:
    text: str
    features: list[int]
    main: bool


def leaf_blocks(page: str) -> list[Block]:
    """Cut a page into its non-empty leaf blocks, in page order.

    Character references are decoded and white space inside a block becomes one space. Missing end
    tags, stray ones and a page cut short do no harm."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[int, ...], bool, int]] = []  # tag, features it gives, main, its place in the page
    parts: list[str] = []
    linked = n_text = at = previous = 0
    in_link = hidden = False

    def close_block() -> None:
        nonlocal linked, n_text, previous
        if parts:
            text = " ".join(entities.unescape("".join(parts)).split())
            parts.clear()
            if text:
                share, n = linked / max(n_text, 1), len(text)
                holders = [(t, place) for t, _, _, place in stack if t not in INLINE]
                own = holders[-1][0] if holders else "body"
                parent = holders[-2][1] if len(holders) > 1 else -1
                found = {_AT["any"], _AT[f"is {own}"] if f"is {own}" in _AT else _AT["is other"]}
                found.update(f for _, given, _, _ in stack for f in given)
                found.add(_AT[f"links {0 if share == 0 else 1 if share < 0.3 else 2 if share < 0.7 else 3}"])
                found.add(_AT[f"length {(n > 20) + (n > 60) + (n > 150) + (n > 400)}"])
                if text[-1] in ".!?…\"'”":
                    found.add(_AT["sentence"])
                if "©" in text or "All rights reserved" in text:
                    found.add(_AT["copyright"])
                if blocks and parent == previous:
                    found.add(_AT["same parent"])
                previous = parent
                blocks.append(Block(text, sorted(found), any(m for _, _, m, _ in stack)))
        linked = n_text = 0

    def add(text: str) -> None:
        nonlocal linked, n_text
        if text and not hidden:
            parts.append(text)
            n_text += len(text)
            linked += len(text) * in_link

    while token := _TOKEN.search(page, at):
        add(page[at : token.start()])
        at = token.end()
        end, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if hidden and not end and tag in NOT_DRAWN:
            holders = [t for t, *_ in stack]
            if "svg" in holders and HTML_IN_SVG.isdisjoint(holders):
                del stack[holders.index("svg") :]
                hidden = any(t in HIDDEN for t, *_ in stack)
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            add(" ")
        if end:
            if any(t == tag for t, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag in RAW and not (hidden and token[3].endswith("/") and any(t == "svg" for t, *_ in stack)):
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
            continue
        elif tag not in VOID and not token[3].endswith("/"):
            closed = CLOSED_BY.get(tag, frozenset())
            while stack and (stack[-1][0] in closed or tag not in INLINE and tag not in HIDDEN and stack[-1][0] in INLINE):
                if stack.pop()[0] in closed:
                    break
            given, main = [_AT[f"in {tag}"]] if tag in TAGS else [], False
            for name, value in _NAMES.findall(token[3]):
                main = main or name.lower() == "data-main"
                given += [_AT[f"named {_HINT_OF[w]}"] for x in _PART.findall(value) if (w := x.lower()) in _HINT_OF]
            stack.append((tag, tuple(given), main, at))
        in_link = any(t == "a" for t, *_ in stack)
        hidden = any(t in HIDDEN for t, *_ in stack)
    add(page[at:])
    close_block()
    if blocks:
        blocks[0].features.append(_AT["first"])
        blocks[-1].features.append(_AT["last"])
    return blocks


@dataclass
class Field:
    """Weights of the conditional random field: of features for main text, and of label changes."""

    weights: np.ndarray
    moves: np.ndarray  # from label to label

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        weights = self.weights.tolist()
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            if i:
                came0, came1 = to0 + main > stay0 + other, stay1 + main >= to1 + other
                other, main = (to0 + main if came0 else stay0 + other), (stay1 + main if came1 else to1 + other)
                back.append((came0, came1))
            main += sum(weights[f] for f in block.features)
        labels = [main >= other][: len(blocks)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit(pages: list[list[Block]], steps: int = 200, rate: float = 0.1, penalty: float = 1e-4) -> Field:
    """Maximise the conditional likelihood of labelled pages; the forward-backward pass runs over all at once."""
    pages = [p[i : i + STRETCH] for p in pages for i in range(0, len(p), STRETCH)]
    weights, moves = np.zeros(len(FEATURES)), np.zeros((2, 2))
    if not pages:
        return Field(weights, moves)
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, len(FEATURES)), np.float32)
    y = np.zeros((len(pages), longest), int)
    real = np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        for j, block in enumerate(page):
            x[i, j, block.features] = 1
            y[i, j], real[i, j] = block.main, True
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    n = real.sum()
    state = [np.zeros_like(a) for a in (weights, weights, moves, moves)]
    for step in range(1, steps + 1):
        unary = np.stack([np.zeros(x.shape[:2]), x @ weights], -1)
        ahead = np.zeros_like(unary)
        behind = np.zeros_like(unary)
        ahead[:, 0] = unary[:, 0]
        for t in range(1, longest):
            went = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + unary[:, t]
            ahead[:, t] = np.where(real[:, t, None], went, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            next_ = unary[:, t + 1] + behind[:, t + 1]
            came = np.logaddexp(moves[:, 0] + next_[:, :1], moves[:, 1] + next_[:, 1:])
            behind[:, t] = np.where(real[:, t + 1, None], came, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * real
        pair = ahead[:, :-1, :, None] + moves + (unary + behind)[:, 1:, None, :] - total[..., None, None]
        expected = (np.exp(pair) * real[:, 1:, None, None]).sum((0, 1))
        slopes = (np.einsum("pt,ptf->f", y * real - chance, x) / n - penalty * weights, (seen - expected) / n - penalty * moves)
        for k, (value, slope) in enumerate(zip((weights, moves), slopes, strict=True)):
            state[2 * k] = 0.9 * state[2 * k] + 0.1 * slope
            state[2 * k + 1] = 0.99 * state[2 * k + 1] + 0.01 * slope**2
            value += rate * (state[2 * k] / (1 - 0.9**step)) / (np.sqrt(state[2 * k + 1] / (1 - 0.99**step)) + 1e-8)
    return Field(weights, moves)


# Layouts for labelled pages. {main} is the main text, {n} other texts of the corpus, {links} a list of links.
LAYOUTS = (
    "<header class='site-header'><a href='/'>{n}</a></header><div id=cookie-notice><p>{n}</p></div><main>{main}</main>"
    "<aside class=sidebar><h3>{n}</h3>{links}</aside><footer><p>&copy; {n}</p></footer>",
    "<div class=top-menu>{links}</div><div class='post-content'>{main}</div><div id=comments><h3>{n}</h3><div class=comment>"
    "<p>{n}</p></div><div class=comment><p>{n}</p></div><form class=reply><label>{n}</label></form></div><div class=footer>{n}</div>",
    "<nav>{links}</nav><div class=ad>{n}</div><article>{main}<aside class=related>{links}</aside></article>"
    "<section class=comments><p>{n}</p><p>{n}</p></section><footer>{n}</footer>",
    "<div id=wrapper><div id=nav>{links}</div><div id=content>{main}<div class=advert><p>{n}</p></div></div>"
    "<div id=side><p>{n}</p>{links}</div></div><div class=newsletter><p>{n}</p><form><button>{n}</button></form></div>",
    "<table><tr><td>{links}</td><td>{main}</td></tr></table><p class=copyright>&copy; {n}</p>",
    "<header><h2>{n}</h2><nav>{links}</nav></header><div role=alert class=banner>{n}</div><article><header>{head}</header>{main}"
    "<div class=share>{links}</div></article><div class=promo><p>{n}</p></div><footer><ul><li>{n}</li></ul></footer>",
    "<ul>{links}</ul>{main}<hr><div>{links}</div><address>{n}</address>",
)


def _dressed(text: str, way: float) -> str:
    """A main text as a list of its sentences, under a heading of its own, or as a paragraph with a link."""
    sentences = [entities.escape(x) for x in text.split(". ")]
    if way < 0.15:
        return "<ul data-main=yes>" + "".join(f"<li>{x}</li>" for x in sentences) + "</ul>"
    if way < 0.3:
        return f"<h2 data-main=yes>{sentences[0][:40]}</h2><p data-main=yes>{sentences[-1]}</p>"
    first, _, more = entities.escape(text).partition(" ")
    return f"<p data-main=yes><a href=/>{first}</a> {more}</p>" if way < 0.5 else f"<p data-main=yes>{first} {more}</p>"


def labelled_pages(pages: list[str], seed: int = 1) -> list[str]:
    """Make labelled pages from unlabelled ones: their texts, laid out in ways whose main part is known.

    Articles give the main text and all other blocks the rest. A page's own layout, with its article
    marked, comes along with one of ``LAYOUTS``."""
    random = np.random.Generator(np.random.PCG64(seed))
    out, rest = [], ["Home", "About us", "Contact"]
    for i, page in enumerate(pages):
        blocks = leaf_blocks(page)
        article = [b for b in blocks if _AT["in article"] in b.features or _AT["in main"] in b.features]
        rest = [*rest, *(b.text for b in blocks if b not in article)][-500:]
        if not article:
            continue
        out.append(re.sub(r"<(article|main)\b", r"<\1 data-main=yes", page, flags=re.IGNORECASE))
        main = [f"<h1 data-main=yes>{entities.escape(article[0].text)}</h1>"]
        main += [_dressed(b.text, float(random.random())) for b in article[1:]]

        def other() -> str:
            return entities.escape(rest[int(random.integers(len(rest)))])

        layout = LAYOUTS[i % len(LAYOUTS)]
        head = "{head}" in layout
        for part in re.findall(r"\{(?:n|links)\}", layout):
            links = "<ul>" + "".join(f"<li><a href=/>{other()}</a></li>" for _ in range(int(random.integers(2, 7)))) + "</ul>"
            layout = layout.replace(part, other() if part == "{n}" else links, 1)
        out.append(layout.replace("{head}", main[0]).replace("{main}", "".join(main[1:] if head else main)))
    return out


def train(pages: DataFrame, limit: int = TRAINING_PAGES) -> Field:
    """Learn from pages labelled by ``labelled_pages``, made of ``limit`` pages chosen by a hash of their id."""
    chosen = pages.where("html IS NOT NULL").select("page_id", F.col("html").cast("string").alias("html"))
    ids = chosen.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(limit)
    rows = chosen.join(F.broadcast(ids), "page_id").orderBy("page_id").toPandas()
    return fit([leaf_blocks(p) for p in labelled_pages(rows["html"].tolist())])


def extract(pages: DataFrame, field: Field) -> DataFrame:
    """The main text of each page: its main blocks in page order, joined by an empty line.

    Null or empty html, and pages without main text, give an empty text. Returns page_id, url, text."""

    def work(columns, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        found = []
        for page in texts:
            blocks = leaf_blocks(page.as_py() or "")
            found.append("\n\n".join(b.text for b, main in zip(blocks, field.main_blocks(blocks), strict=True) if main))
        yield pa.record_batch([columns["page_id"], columns["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])

    return map_texts(pages.withColumn("url", F.col("url").cast("string")), ["page_id", "url"], "html", work, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, found by a model that learnt from the corpus's own texts."""
    pages = read_table(spark, tables_dir, "pages")
    return extract(pages, train(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))
