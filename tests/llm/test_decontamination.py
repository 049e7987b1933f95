"""Test containment search against a brute-force comparison of every benchmark item with every document."""

import random
import re

import pytest

from stampbook.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    make_random_text,
    reference_shingles,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEMS = [
    make_random_text(500 + size, size) for size in (3, 5, 6, 9, 14, 24, 40, 59, 300)
] + [None, "?!"]


def shingles(text: str | None) -> set:
    return reference_shingles(re.findall(r"[^\W_]+", (text or "").lower()))


def corpus() -> list[str | None]:
    rng = random.Random(0)
    texts = [None, "", BENCHMARK_ITEMS[0]]
    words = BENCHMARK_ITEMS[5].split()
    for item in BENCHMARK_ITEMS[:9]:
        edited_item = replace_words(item, rng.sample(range(item.count(" ") + 1), 1))
        for variant in (item, edited_item, item.upper().replace(" ", "!! ")):
            texts.append(
                f"{make_random_text(len(texts), rng.choice([0, 30, 3000]))} {variant} {make_random_text(-len(texts), 7)}"
            )
    split_item = " ".join([*words[:14], make_random_text(7, 500), *words[10:]])
    return [
        *texts,
        " ".join(words[:20]),
        " ".join(words[:19]),
        split_item,
        " ".join(BENCHMARK_ITEMS[:9]),
    ]


@pytest.mark.parametrize(
    "containment",
    [ContainmentConfig(), ContainmentConfig(threshold=0.5, block_bytes=10_000)],
)
def test_all_contained_items_are_found(spark, containment):
    def reference_matches(text: str | None) -> list[dict]:
        doc_shingles = shingles(text)
        overlaps = [
            (item_id, len(doc_shingles & item), len(item))
            for item_id, item in enumerate(map(shingles, BENCHMARK_ITEMS))
            if item
        ]
        return [
            {"item_id": item_id, "shared": shared, "size": size}
            for item_id, shared, size in overlaps
            if shared / size >= containment.threshold
        ]

    items = documents(
        spark, [*enumerate(BENCHMARK_ITEMS), (4, BENCHMARK_ITEMS[4])], key="item_id"
    )
    actual = find_benchmark_items(
        documents(spark, enumerate(corpus())), items, containment
    )
    assert collect_sorted_rows(actual) == [
        (doc_id, reference_matches(text)) for doc_id, text in enumerate(corpus())
    ]


def test_drop_contaminated_preserves_clean_and_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (None, BENCHMARK_ITEMS[6]),
            (3, f"So: {BENCHMARK_ITEMS[6]}."),
        ],
    )
    clean_docs = drop_contaminated(
        docs, documents(spark, [(None, BENCHMARK_ITEMS[6])], key="item_id")
    )
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        documents(spark, make_edge_case_rows())
    )


def test_empty_documents_or_benchmark(spark):
    non_empty_df = documents(spark, [(1, BENCHMARK_ITEMS[5])])
    empty_df = documents(spark, [])
    assert collect_sorted_rows(
        find_benchmark_items(
            non_empty_df, empty_df.withColumnRenamed("doc_id", "item_id")
        )
    ) == [(1, [])]
    assert (
        collect_sorted_rows(
            find_benchmark_items(
                empty_df, non_empty_df.withColumnRenamed("doc_id", "item_id")
            )
        )
        == []
    )
