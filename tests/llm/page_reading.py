"""Pure-Python reference implementation of the block classifier's feature extraction and tree traversal."""

import csv
from functools import cache
from importlib.resources import files
from itertools import groupby

import numpy as np

from fleetposture.llm.decision_tree import Split, Tree, fit_tree
from fleetposture.llm.html_extraction import MAX_DEPTH


def main_text(blocks: list[dict]) -> str:
    content_texts = []
    for block, features in zip(blocks, _extract_features(blocks)):
        node = bundled_tree()
        while isinstance(node, Split):
            node = node.low if features[node.feature] <= node.threshold else node.high
        content_texts += [block["text"]] if node else []
    return "\n".join(content_texts)


@cache
def bundled_tree() -> Tree:
    rows = list(
        csv.DictReader(
            files("fleetposture.llm")
            .joinpath("labelled_blocks.csv")
            .read_text()
            .splitlines()
        )
    )
    examples = []
    for _, page_rows in groupby(rows, lambda row: row["page"]):
        examples += _extract_features(
            [
                {name: int(row[name]) for name in row.keys() - {"page", "what"}}
                for row in page_rows
            ]
        )
    columns = {
        name: np.array([example[name] for example in examples]) for name in examples[0]
    }
    return fit_tree(
        columns, np.array([row["is_content"] == "1" for row in rows]), MAX_DEPTH
    )


def _extract_features(blocks: list[dict]) -> list[dict]:
    body = [
        block
        for block in blocks
        if not block["in_furniture"] and not block["named_furniture"]
    ]
    article = [block for block in body if block["in_article"]]
    has_article = any(
        block["heading"] for block in article
    ) or 3 * _count_non_link_words(article) > _count_non_link_words(body)
    empty_block = {"words": 0, "link_words": 0}
    feature_rows = []
    for prev_block, block, next_block in zip(
        [empty_block, *blocks], blocks, [*blocks[1:], empty_block]
    ):
        features = {
            name: block[name]
            for name in ("in_furniture", "named_furniture", "in_article")
        }
        features["beside_article"] = int(has_article and not block["in_article"])
        features |= {name: block[name] for name in ("heading", "sentence")}
        for prefix, source_block in (
            ("", block),
            ("previous_", prev_block),
            ("next_", next_block),
        ):
            features[f"{prefix}link_density"] = source_block["link_words"] / max(
                source_block["words"], 1
            )
            features[f"{prefix}words"] = source_block["words"]
        feature_rows.append(features)
    return feature_rows


def _count_non_link_words(blocks: list[dict]) -> int:
    return sum(block["words"] - block["link_words"] for block in blocks)
