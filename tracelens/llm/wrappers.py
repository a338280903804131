"""Main text of web pages, by wrappers learned from the pages of each host.

The element trees of a host's pages are aligned by simple tree matching. Nodes
that hold the same text on nearly every page belong to the host's template;
slots whose text varies hold content, unless their elements mark them as menus,
adverts and the like. What a page marks as its article or main part is content
even if most pages of the host carry the same.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.page_blocks import page_blocks
from tracelens.llm.storage import read_table, stored

#: Fewest pages of a host that make a wrapper, and the share of them on which template text is the same.
PAGES = 5
CONSTANT = 0.8
#: Texts counted at a node. Any text on more than one page in nine keeps a count.
COUNTED = 8
#: Groups in which a host's partial wrappers are merged before they meet.
GROUPS = 32

BLOCK = pa.struct([("path", pa.string()), ("text", pa.string()), ("digest", pa.string()), ("content", pa.bool_())])
BLOCKS_DDL = "array<struct<path: string, text: string, digest: string, content: boolean>>"

#: A node of an aligned tree: label, pages, {digest of a text: pages with it}, children.
Node = list


def page_tree(blocks: list[dict]) -> Node:
    """The element tree above the blocks of one page."""
    root: Node = ["", 1, {}, []]
    nodes = {"": root}
    for block in blocks:
        path, above = block["path"], root
        steps = path.split("/")[1:]
        for depth in range(len(steps)):
            here = "/".join(steps[: depth + 1])
            if here not in nodes:
                nodes[here] = [steps[depth].partition(":")[2], 1, {}, []]
                above[3].append(nodes[here])
            above = nodes[here]
        above[2][block["digest"]] = 1
    return root


def _matched(a: list[Node], b: list[Node], weigh: bool = False) -> tuple[list[tuple[int, int]], int]:
    """Pairs of children on the heaviest in-order matching of two lists, and (if asked) its weight.

    Equal labels at both ends pair up at once; only what lies between is searched.
    """
    start, tail = 0, 0
    shorter = min(len(a), len(b))
    while start < shorter and a[start][0] == b[start][0]:
        start += 1
    while tail < shorter - start and a[-1 - tail][0] == b[-1 - tail][0]:
        tail += 1
    ends = [(i, i) for i in range(start)] + [(len(a) - t, len(b) - t) for t in range(tail, 0, -1)]
    total = sum(tree_match(a[i], b[j]) for i, j in ends) if weigh else 0
    x, y = a[start : len(a) - tail], b[start : len(b) - tail]
    if x and y:
        weight = {(i, j): tree_match(l, r) for i, l in enumerate(x) for j, r in enumerate(y) if l[0] == r[0]}
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i in range(len(x)):
            for j in range(len(y)):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight.get((i, j), 0))
        i, j = len(x), len(y)
        total += best[i][j]
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                ends.append((start + i, start + j))
    return sorted(ends), total


def tree_match(a: Node, b: Node) -> int:
    """Simple tree matching: nodes in the largest common top-down part of two trees."""
    return 1 + _matched(a[3], b[3], weigh=True)[1] if a[0] == b[0] else 0


def merge(wrapper: Node, other: Node) -> None:
    """Align ``other`` with ``wrapper`` and add its pages, texts and unmatched nodes."""
    wrapper[1] += other[1]
    texts = wrapper[2]
    for text, pages in other[2].items():
        texts[text] = texts.get(text, 0) + pages
    if len(texts) > COUNTED:
        # Take the count of the first text that finds no room from all of them.
        least = sorted(texts.values(), reverse=True)[COUNTED]
        wrapper[2] = {t: n - least for t, n in texts.items() if n > least}
    children, done = [], [0, 0]
    mine, theirs = wrapper[3], other[3]
    for i, j in [*_matched(mine, theirs)[0], (len(mine), len(theirs))]:
        children += mine[done[0] : i] + theirs[done[1] : j]
        if i < len(mine):
            merge(mine[i], theirs[j])
            children.append(mine[i])
        done = [i + 1, j + 1]
    wrapper[3] = children


def template_texts(wrapper: Node) -> list[str]:
    """Path of labels and text of every node that is the same on nearly all pages."""
    found, least = [], max(PAGES * CONSTANT, wrapper[1] * CONSTANT)
    open_ = [("", wrapper)]
    while open_:
        path, node = open_.pop()
        found += [f"{path} {text}" for text, pages in node[2].items() if pages >= least]
        open_ += [(f"{path}/{child[0]}", child) for child in node[3]]
    return found


def _blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def described(path: str, text: str, content: bool) -> dict:
        digest = hashlib.blake2b(text.encode(), digest_size=8).hexdigest()
        return {"path": path, "text": text if content else None, "digest": digest, "content": content}

    for pages in batches:
        yield pa.array([[described(*b) for b in page_blocks(p.as_py() or "")] for p in pages], pa.list_(BLOCK))


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among a task's pages; a page repeated there counts once."""
    wrappers: dict[str, Node] = {}
    seen: set[tuple] = set()
    for batch in batches:
        for host, blocks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page = hash((host, *(b["digest"] for b in blocks)))
            if page in seen:
                continue
            seen.add(page)
            if host in wrappers:
                merge(wrappers[host], page_tree(blocks))
            else:
                wrappers[host] = page_tree(blocks)
    yield pa.record_batch(
        {"host": pa.array(list(wrappers), pa.string()), "wrapper": pa.array(map(json.dumps, wrappers.values()), pa.string())}
    )


def _merged(wrappers: pd.Series) -> Node:
    merged = json.loads(wrappers.iloc[0])
    for other in wrappers.iloc[1:]:
        merge(merged, json.loads(other))
    return merged


def _merge_group(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(_merged(group["wrapper"]))]})


def _template(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": [group["host"].iloc[0]], "template": [template_texts(_merged(group["wrapper"]))]})


def host_of(url: Column) -> Column:
    """The host name in a URL, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_text(pages: DataFrame, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with a column of each page's main text; the HTML column is left out.

    Blocks of text follow in page order with one space between them. Character
    references are decoded, and white space within a block becomes one space.
    NULL and empty pages have an empty text. Hosts with fewer than ``PAGES``
    pages, and pages without a host, have no template: only the elements then
    tell what is content. If a template covers all content of a page, the page
    keeps it. Repeated rows stay; a column already named ``output`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in (output.lower(), html.lower())]
    blocks = F.arrow_udf(_blocks, BLOCKS_DDL).asNondeterministic()(F.col(f"`{html}`"))
    parsed = stored(pages.select(F.struct(*kept).alias("page"), host_of(F.col(f"`{url}`")).alias("host"), blocks.alias("blocks")), "page-blocks")
    trees = parsed.where("host != ''").select(
        "host", F.transform("blocks", lambda b: F.struct(b["path"].alias("path"), b["digest"].alias("digest"))).alias("blocks")
    )
    partial = trees.mapInArrow(_partial_wrappers, "host string, wrapper string").withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(GROUPS)))
    templates = (
        partial.groupBy("host", "part").applyInPandas(_merge_group, "host string, wrapper string")
        .groupBy("host").applyInPandas(_template, "host string, template array<string>")
        .where(F.size("template") > 0)
    )
    # From a stored table Spark knows the templates' size, and moves the pages only if they are too large to send around.
    templates = stored(templates, "host-templates")
    content = parsed.select("page", "host", F.filter("blocks", lambda b: b["content"]).alias("content"))
    joined = content.join(templates, "host", "left")

    def varies(block: Column) -> Column:
        return block["path"].rlike(r":(article|main)(\.|/|$)") | ~F.array_contains(F.col("template"), F.concat_ws(" ", F.regexp_replace(block["path"], r"/\d+:", "/"), block["digest"]))

    varying = F.when(F.col("template").isNull(), F.col("content")).otherwise(F.filter("content", varies))
    chosen = joined.select("page", "content", varying.alias("varying"))
    chosen = chosen.select("page", F.when(F.size("varying") > 0, F.col("varying")).otherwise(F.col("content")).alias("chosen"))
    return chosen.select("page.*", F.array_join(F.transform("chosen", lambda b: b["text"]), " ").alias(output))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
