"""Main text of web pages, by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks.  Each is told by hashed vectors
of its tag path (tags, classes and ids) and its words.  A bidirectional LSTM
reads the whole sequence, so a block is judged in the context of its page.  It
is trained here, on pages laid out at random from ``MAIN`` and ``OTHER``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_SIZE, WORD_SIZE, HIDDEN = 128, 32, 16
INPUTS = PATH_SIZE + WORD_SIZE + 2
TRAINING_PAGES = 1_000
#: Blocks (padding included) that go through the network together.
BATCH_BLOCKS = 16_384

#: Tags that stay within a block, that hold no content, whose content is no text, and those of them that hold no tags.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TEXT = ("script", "style", "noscript", "template", "textarea", "title", "svg", "select", "iframe")
RAW_TEXT = ("script", "style", "textarea", "title")

#: Containers of an article's text, and of what surrounds it, with typical class names.
MAIN = ("article", "main", "article.post", "div.content", "div.article-body", "div.post-content", "div.entry", "section.story", "div#main", "div.text", "div")
OTHER = (
    "nav", "ul.menu", "div.navigation", "div.breadcrumb", "header", "div.header", "div.masthead", "footer", "div.footer",
    "div.copyright", "aside", "div.sidebar", "div.widget", "div.related", "div.ad", "div.ads", "div.advert", "div.banner",
    "div.sponsored", "div.promo", "div.cookie-notice", "div.notice", "div.consent", "div.alert", "div.popup", "form",
    "div.newsletter", "div.subscribe", "div.login", "div.search", "div.comments", "section.comments", "div.comment", "ol.comment-list",
    "div#comments", "div.share", "div.social", "div.tags",
)

_OPEN = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_VALUE = re.compile(r""">|=\s*(["'])""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


#: Of the elements around a block, so many of the innermost tell it.
PATH_ELEMENTS = 64


class Tag(NamedTuple):
    """A tag, or a comment or declaration, which has no name."""

    start: int
    end: int
    closing: bool
    name: str
    attributes: str


class Tags:
    """Finds the tags of a page, in time linear in its length.

    A quote begins a value only after an equals sign.  Once a quoted value turns
    out to have no end, tags end at their first ``>``.  What looks like a tag but
    never ends is text.
    """

    def __init__(self, page: str) -> None:
        self.page, self.quotes = page, True

    def _end(self, at: int) -> int:
        """Where the tag whose attributes begin at ``at`` is over; 0 if it never is."""
        first = at
        while self.quotes and (m := _VALUE.search(self.page, at)):
            if not m[1]:
                return m.end()
            if (close := self.page.find(m[1], m.end())) < 0:
                break
            at = close + 1
        self.quotes = False
        return self.page.find(">", first) + 1

    def after(self, at: int) -> Tag | None:
        """The first tag from ``at`` on."""
        if not (m := _OPEN.search(self.page, at)):
            return None
        if m[1]:
            end = self.page.find("-->", m.end())
            return Tag(m.start(), end + 3 if end >= 0 else len(self.page), False, "", "")
        end = self._end(m.end()) if m[3] else self.page.find(">", m.end()) + 1
        return Tag(m.start(), end, bool(m[2]), (m[3] or "").lower(), self.page[m.end():end - 1]) if end else None


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    link_chars: int


def _after_raw(page: str, tag: str, at: int) -> int:
    """Where the content from ``at`` on and its end tag are over: at the end of the page if there is no end tag."""
    end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
    return end.end() if end else len(page)


def _hidden_ends(page: str, at: int) -> dict[int, int]:
    """Where elements of ``HIDDEN_TEXT`` that may hold tags end, by where their content begins.

    Those without an end tag of their own, such as a self-closed ``svg``, are left out.
    """
    begun: dict[str, list[int]] = {tag: [] for tag in HIDDEN_TEXT}
    ends, tags = {}, Tags(page)
    while m := tags.after(at):
        at, tag = m.end, m.name
        if tag not in begun:
            continue
        if m.closing:
            if begun[tag]:
                ends[begun[tag].pop()] = at
        elif tag in RAW_TEXT:
            at = _after_raw(page, tag, at)
        elif tag != "svg" or not m.attributes.endswith("/"):
            begun[tag].append(at)
    return ends


def blocks_of(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space and character references resolved."""
    page, found, parts, at = page or "", [], [], 0
    stack: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    links = 0
    hidden_ends: dict[int, int] | None = None
    opened: Counter = Counter()  # open elements by tag
    tags = Tags(page)

    def text(raw: str) -> None:
        nonlocal path, links
        if raw:
            if not parts or not path:
                path = tuple(name for _, names in stack[-PATH_ELEMENTS:] for name in names)
            parts.append(html.unescape(raw))
            links += len(raw) * (opened["a"] > 0)

    def close() -> None:
        nonlocal path, links
        if joined := " ".join("".join(parts).split()):
            found.append(Block(joined, path, min(links, len(joined))))
        parts.clear()
        path, links = (), 0

    while m := tags.after(at):
        text(page[at:m.start])
        at, tag = m.end, m.name
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
        if m.closing:
            while opened[tag]:
                top = stack.pop()[0]
                opened[top] -= 1
                if top == tag:
                    break
        elif tag in RAW_TEXT:
            at = _after_raw(page, tag, at)
        elif tag in HIDDEN_TEXT:
            if hidden_ends is None:
                hidden_ends = _hidden_ends(page, m.start)
            at = hidden_ends.get(at, at)
        elif tag not in VOID and not m.attributes.endswith("/"):
            if tag not in INLINE:
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == "p"):
                    opened[stack.pop()[0]] -= 1
            names = [n.lower() for got in _NAMES.findall(m.attributes) for n in re.split(r"[\W_]+", "".join(got)) if n]
            stack.append((tag, (f"<{tag}>", *names)))
            opened[tag] += 1
    text(page[at:])
    close()
    return found


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, length and share of links."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    for row, b in zip(x, blocks, strict=True):
        for name in b.path:
            h = crc32(name.encode("utf-8", "surrogatepass"))
            row[h % PATH_SIZE] = 1 if h & 1 << 20 else -1
        words = b.text.lower().split()
        for word in words:
            h = crc32(word.encode("utf-8", "surrogatepass"))
            row[PATH_SIZE + h % WORD_SIZE] += (1 if h & 1 << 20 else -1) / len(words)
        row[-2:] = np.log1p(len(b.text)) / 5, b.link_chars / len(b.text)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """One direction over (steps, pages, inputs); padding leaves the state as it is."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = x[t] @ w + h @ u + b
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        new = f * c + i * g
        kept.append((h, c, i, f, o, g, new))
        c = np.where(mask[t], new, c)
        h = np.where(mask[t], o * np.tanh(new), h)
        out[t] = h
    return out, kept


def _back(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, kept: list, dout: np.ndarray) -> list[np.ndarray]:
    """Gradients of ``w``, ``u`` and the bias by back-propagation through time."""
    dw, du, db = np.zeros_like(w), np.zeros_like(u), np.zeros(4 * HIDDEN, np.float32)
    dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
    for t in reversed(range(len(x))):
        h, c, i, f, o, g, new = kept[t]
        dh = dh + dout[t]
        th = np.tanh(new)
        dnew = np.where(mask[t], dc + dh * o * (1 - th * th), 0)
        dz = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f),
                             np.where(mask[t], dh * th, 0) * o * (1 - o), dnew * i * (1 - g * g)], 1)
        dw += x[t].T @ dz
        du += h.T @ dz
        db += dz.sum(0)
        dh = np.where(mask[t], dz @ u.T, dh)
        dc = np.where(mask[t], dnew * f, dc)
    return [dw, du, db]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    mask = np.zeros((*x.shape[:2], 1), bool)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, True
    return x, mask


class Labeller:
    """The network: ``weights`` are those of both directions, then of the output."""

    def __init__(self, seed: int = 0) -> None:
        r = np.random.default_rng(seed)
        one = lambda: [r.normal(0, 0.1, (INPUTS, 4 * HIDDEN)), r.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)), np.zeros(4 * HIDDEN)]
        self.weights = [w.astype(np.float32) for w in (*one(), *one(), r.normal(0, 0.1, 2 * HIDDEN), np.zeros(1))]

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept = _run(x, mask, *self.weights[:3])
        back, kept_back = _run(x[::-1], mask[::-1], *self.weights[3:6])
        both = np.concatenate([ahead, back[::-1]], 2)
        return _sigmoid(both @ self.weights[6] + self.weights[7]), both, kept, kept_back

    def main_blocks(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text.  Pages of like length share a batch."""
        found = [np.zeros(0, bool)] * len(pages)
        order = [k for k in sorted(range(len(pages)), key=lambda k: -len(pages[k])) if len(pages[k])]
        while order:
            n = max(1, BATCH_BLOCKS // len(pages[order[0]]))
            now, order = order[:n], order[n:]
            p = self.forward(*_padded([pages[k] for k in now]))[0]
            for i, k in enumerate(now):
                found[k] = p[:len(pages[k]), i] > 0.5
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 4, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of all blocks."""
        m, v = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            for at in range(0, len(pages), batch):
                x, mask = _padded(pages[at:at + batch])
                y = np.zeros(x.shape[:2], np.float32)
                for k, own in enumerate(labels[at:at + batch]):
                    y[:len(own), k] = own
                p, both, kept, kept_back = self.forward(x, mask)
                d = np.where(mask[..., 0], p - y, 0) / mask.sum()
                dboth = d[..., None] * self.weights[6]
                grads = [*_back(x, mask, *self.weights[:2], kept, dboth[..., :HIDDEN]),
                         *_back(x[::-1], mask[::-1], *self.weights[3:5], kept_back, dboth[::-1, :, HIDDEN:]),
                         np.einsum("tb,tbh->h", d, both), d.sum(keepdims=True)[0]]
                step += 1
                for w, g, a, b in zip(self.weights, grads, m, v, strict=True):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)


def made_up_page(r: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The blocks of a random layout, and which are main text."""
    def some(low: int, high: int) -> str:
        return " ".join("".join(r.choice(list("aeioustrnl"), r.integers(2, 9))) for _ in range(r.integers(low, high)))

    def names(container: str) -> tuple[str, ...]:
        tag, *own = re.split(r"[.#-]", container)
        return (f"<{tag}>", *own)

    outer = ("<html>", "<body>", *(("<div>", str(r.choice(["wrapper", "page", "container", "site"]))) if r.random() < 0.4 else ()))
    blocks, main = [], []

    def other(inside: tuple[str, ...]) -> None:
        own = (*inside, *names(str(r.choice(OTHER))))
        listed = r.random() < 0.4
        for _ in range(r.integers(2, 8) if listed else r.integers(1, 4)):
            text = some(1, 4) if listed else some(2, 40)
            blocks.append(Block(text, (*own, *(("<ul>", "<li>", "<a>") if listed else ("<p>",) if r.random() < 0.5 else ())), len(text) * listed))
            main.append(False)

    for _ in range(r.integers(0, 4)):
        other(outer)
    body = (*outer, *names(str(r.choice(MAIN))))
    for k in range(r.integers(1, 14)):
        kind = "<h1>" if k == 0 and r.random() < 0.7 else str(r.choice(["<p>", "<p>", "<p>", "<p>", "<h2>", "<li>", "<blockquote>", "<pre>", "<td>"]))
        text = some(1, 12) if kind[1] == "h" or r.random() < 0.2 else some(5, 90)
        blocks.append(Block(text, (*body, kind), int(len(text) * (r.random() < 0.1) * r.random())))
        main.append(True)
        if r.random() < 0.06:
            other(body)
    for _ in range(r.integers(0, 5)):
        other(body if r.random() < 0.1 else outer)
    return blocks, main


def trained(pages: int = TRAINING_PAGES, seed: int = 0) -> Labeller:
    """A labeller fitted on made-up pages; the same arguments give the same one."""
    r = np.random.default_rng(seed)
    made = [made_up_page(r) for _ in range(pages)]
    labeller = Labeller(seed)
    labeller.fit([vectors(b) for b, _ in made], [np.array(m) for _, m in made])
    return labeller


def main_text(df: DataFrame, labeller: Labeller, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``df`` with the main text of each whole page, one line per block.

    NULL, empty and text-free pages have an empty text.  Repeated rows get the
    same text.  A column named like ``text_col`` is replaced; an empty table stays empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(labeller)

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            texts: list[str] = []
            for at in range(0, len(pages), 250):
                blocks = [blocks_of(p.as_py()) for p in pages.slice(at, 250)]
                chosen = shared.value.main_blocks([vectors(b) for b in blocks])
                texts += ["\n".join(b.text for b, main in zip(own, ok, strict=True) if main) for own, ok in zip(blocks, chosen, strict=True)]
            yield pa.array(texts, pa.string())

    return df.withColumn(text_col, extracted(F.col(html_col)))
