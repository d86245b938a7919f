"""Main text of web pages, by the template that the pages of a host share.

A page is a sequence of tokens: its elements, told apart by their place and names, and its
blocks of text.  Tokens that occur equally often on every page of a host form an equivalence
class.  Classes that occur on most pages and whose elements lie within elements of other such
classes nest into the host's template; text in them is the same everywhere and no content.
What remains are slots, filled anew on each page.  The element that holds nearly all the text of
the slots, bar those named or linked like menus, adverts and so on, is where articles are.

Occurrences are compared by sums of page hashes, so no task sees all pages of a host.  Hosts with
few pages share one template.
"""

from __future__ import annotations

import functools
import html
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.workspace import new_folder

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+>|[^>]*>)|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
RAW = {name: re.compile(f"</{name}", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe")}
# Elements that don't end a block of text, those without an end, and blocks that hold no others of note.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead tfoot pre blockquote caption".split())
# Elements, and words in the names of elements, for what surrounds an article.
APART = set("aside button dialog footer form head header menu nav object option select svg template".split())
APART_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                  "footer header login menu nav navbar navigation newsletter notice pagination popup promo related replies respond "
                  "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
POOLED = 5  # hosts with fewer pages share a template
FIXED = 8  # pages needed to tell repeated text from template text
HASH = 1 << 40


class Block(NamedTuple):
    path: str
    text: str
    linked: int  # characters that are links


def _element(name: str, attributes: str) -> str:
    """An element's name with its classes, id and role, without long numbers."""
    found = [re.sub(r"\d{2,}|[/\s]+", " ", v.strip("\"'")) for v in NAMES.findall(attributes)]
    return ".".join([name, *" ".join(found).split()])


def blocks_of(page: str) -> tuple[list[Block], list[str]]:
    """The blocks of text of a page in order, and the path of every element that can hold others."""
    path, blocks, elements = [""], [], []
    parts: list[str] = []
    linked = links = at = 0

    def ended() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(path[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    while tag := TAG.search(page, at):
        text = page[at:tag.start()]
        parts.append(text)
        linked += len(text) if links else 0
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        ended()
        if name in RAW and not closing:
            end = RAW[name].search(page, at)
            at = end.start() if end else len(page)
        elif closing and name not in LEAVES:
            links = 0
            inside = [i for i, p in enumerate(path) if p.rpartition("/")[2].split(".")[0] == name]
            if inside:
                del path[inside[-1]:]
        elif not closing and name not in VOID and name not in LEAVES and name not in RAW:
            path.append(f"{path[-1]}/{_element(name, attributes[:-1])}")
            elements.append(path[-1])
    parts.append(page[at:])
    linked += len(page) - at if links else 0
    ended()
    return blocks, elements


def _text_token(block: Block) -> str:
    return f"{block.path}\n{xxhash.xxh64_hexdigest(block.text)}"


def _page_tokens(page: str) -> dict[str, list[int]]:
    """Occurrences, characters and linked characters of every token of a page; the token of the page is empty."""
    blocks, elements = blocks_of(page)
    tokens: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path in ["", *elements]:
        tokens[path][0] += 1
    for block in blocks:
        for token in (block.path, _text_token(block)):
            tokens[token][1] += len(block.text)
            tokens[token][2] += block.linked
        tokens[_text_token(block)][0] += 1
    return tokens


def _apart(path: str) -> bool:
    """Whether an element is named like something that surrounds an article."""
    above, _, element = path.rpartition("/")
    name, *names = element.split(".")
    if name in ("html", "body", "main") or name == "article" and not names:
        return False
    if name == "header" and re.search(r"/(article|main)\b", above):
        return False  # an article's own heading
    return name in APART or any(w.lower() in APART_WORDS for n in names for w in NAME_WORD.findall(n))


def template_of(tokens: list[tuple[str, int, int, int, int, int]]) -> dict[str, list[str] | str]:
    """A template from its tokens: token, pages, occurrences, hash of its occurrences, characters, linked characters.

    ``region`` is the path of the element that holds the articles, ``apart`` lists elements in it that
    don't belong to them, and ``fixed`` the blocks of text that are the same on most pages.
    """
    classes = defaultdict(list)
    for token, pages, times, where, *_ in tokens:
        classes[pages, times, where].append(token)
    nested = {""}
    for (_, _, _), members in sorted(classes.items(), key=lambda c: min(map(len, c[1]))):
        above = {t.partition("\n")[0] if "\n" in t else t.rpartition("/")[0] for t in members if t}
        if above <= nested | set(members):
            nested.update(members)
    total = max(pages for _, pages, *_ in tokens)
    fixed = {t for t, pages, times, *_ in tokens if "\n" in t and t in nested and total >= FIXED and pages == times
             and 10 * pages >= 8 * total}
    free, inside = defaultdict(int), defaultdict(int)
    for token, *_, size, linked in tokens:
        path = token.partition("\n")[0]
        if "\n" not in token:
            free[path] += size - linked
        elif token in fixed:
            free[path] -= size - linked
    for path, size in free.items():
        while True:
            inside[path] += size
            if not path:
                break
            path = path.rpartition("/")[0]
    once = {t for t, pages, times, *_ in tokens if "\n" not in t and pages == times and t in nested}
    linked = {t for t, *_, size, links in tokens if "\n" not in t and 2 * links > size}
    # What holds nearly everything is a page's frame, whatever its name.
    apart = {p for p in inside if p and 10 * inside[p] < 9 * inside[""] and (_apart(p) or p in linked)}

    def belongs(path: str) -> bool:
        while path:
            if path in apart:
                return False
            path = path.rpartition("/")[0]
        return True

    kept = defaultdict(int)
    for path, size in free.items():
        while belongs(path):
            kept[path] += size
            if not path:
                break
            path = path.rpartition("/")[0]
        else:
            continue
    region = ""
    while not re.match(r"(article|main)\b", region.rpartition("/")[2]):
        below = [p for p in kept if p and p.rpartition("/")[0] == region and p in once]
        share = lambda p: 5 if re.match(r"(article|main)\b", p.rpartition("/")[2]) else 9
        large = [p for p in below if kept[p] and 10 * kept[p] >= share(p) * kept[region]]
        if not large:
            break
        region = max(large, key=lambda p: (kept[p], p))
    return {"region": region, "apart": sorted(apart), "fixed": sorted(fixed)}


def article_in(blocks: list[Block], template: dict) -> list[str] | None:
    """The blocks of a page in its template's article slots; None if the page lacks the region."""
    region = template["region"]
    own = [b for b in blocks if b.path == region or b.path.startswith(region + "/")]
    if not own:
        return None
    out = []
    for block in own:
        path = block.path
        while path and path != region and path not in template["apart"] and not _apart(path):
            path = path.rpartition("/")[0]
        if path == region and _text_token(block) not in template["fixed"]:
            out.append(block.text)
    return out


@functools.lru_cache(maxsize=64)
def _template(text: str) -> dict:
    found = json.loads(text)
    return {"region": found["region"], "apart": set(found["apart"]), "fixed": set(found["fixed"])}


def article_of(page: str, template: str) -> str:
    """The main text of a page, blocks parted by an empty line."""
    blocks, elements = blocks_of(page)
    found = article_in(blocks, _template(template))
    if found is None and blocks:  # the page follows another template than most of its host
        alone = template_of([(t, 1, n, n, size, links) for t, (n, size, links) in _page_tokens(page).items()])
        found = article_in(blocks, alone)
    return "\n\n".join(found or [])


def host_of(url: str | Column) -> Column:
    """The lower-cased host of an address; empty if it has none."""
    address = F.col(url) if isinstance(url, str) else url
    return F.lower(F.coalesce(F.regexp_extract(address, r"://([^/?#]*)", 1), F.lit("")))


def host_templates(df: DataFrame, url: str, page: str) -> DataFrame:
    """``host`` and ``template`` of every host with enough pages; the one of all others has the host NULL."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0] * 5)
            for host, text in zip(*(c.to_pylist() for c in batch.columns)):
                where = xxhash.xxh64_intdigest(text)
                for token, (times, size, linked) in _page_tokens(text).items():
                    row = found[host, token]
                    for i, value in enumerate((1, times, times * where % HASH, size, linked)):
                        row[i] += value
                    row[2] %= HASH
            rows = [(*k, *v) for k, v in found.items()]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(counts, r)) for r in rows],
                pa.schema([("host", pa.string()), ("token", pa.string()), *((c, pa.int64()) for c in counts[2:])]))

    counts = ["host", "token", "pages", "times", "place", "size", "linked"]
    summed = [F.sum(c).alias(c) for c in counts[2:]]
    rows = df.select(host_of(url).alias("host"), F.coalesce(F.col(page), F.lit("")).alias("page"))
    spark = df.sparkSession
    at = new_folder(spark, "page-tokens")
    rows.mapInArrow(counted, "host string, token string, pages long, times long, place long, size long, linked long") \
        .groupBy("host", "token").agg(*summed).write.parquet(at)
    tokens = spark.read.parquet(at)
    large = tokens.where((F.col("token") == "") & (F.col("pages") >= POOLED)).select("host", F.lit(True).alias("large"))
    sites = tokens.join(large, "host", "left").withColumn("host", F.when(F.col("large"), F.col("host"))).groupBy("host", "token").agg(*summed)
    whole = sites.where("token = ''").select(F.col("host").alias("of"), F.col("pages").alias("all"))
    # A page has few tokens, so few are on half of a host's pages or more.
    usual = sites.join(whole, F.col("host").eqNullSafe(F.col("of"))).where(2 * F.col("pages") >= F.col("all"))
    listed = usual.groupBy("host").agg(F.sort_array(F.collect_list(F.struct(*counts[1:]))).alias("tokens"))

    def deduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [json.dumps(template_of([tuple(t.values()) for t in row])) for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.string())], ["host", "template"])

    return listed.mapInArrow(deduced, "host string, template string")


def main_text(df: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The article of every page without what surrounds it: the key, the address, ``text`` and ``n_chars``.

    White space within a block of text becomes one space, and blocks are joined by an empty line.
    A NULL or empty page has an empty text, and a page without an address or whose host has few
    pages uses the template of all such pages.  Repeated rows are each returned; other columns are ignored.
    """
    spark = df.sparkSession
    at = new_folder(spark, "page-templates")
    host_templates(df, url, page).write.parquet(at)
    templates = spark.read.parquet(at)
    shared = templates.where(F.col("host").isNull()).select("template").first()
    other = shared[0] if shared else json.dumps({"region": "", "apart": [], "fixed": []})

    @F.arrow_udf("string")
    def extracted(pages: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([article_of(p.as_py(), t.as_py()) for p, t in zip(pages, templates)], pa.string())

    own = templates.where(F.col("host").isNotNull()).select(F.col("host").alias("_host"), F.col("template").alias("_template"))
    rows = df.select(F.col(key), F.col(url), F.coalesce(F.col(page), F.lit("")).alias("_page"), host_of(url).alias("_host"))
    texts = rows.join(own, "_host", "left").select(
        key, url, extracted("_page", F.coalesce("_template", F.lit(other))).alias("text"))
    return texts.select(key, url, "text", F.length("text").cast("long").alias("n_chars"))
